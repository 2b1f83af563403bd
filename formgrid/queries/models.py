"""Clustering, matching and prediction queries over the records and their attributes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions.slots import timestamp_ntz_literal
from formgrid.keys import RECORD
from formgrid.models.approval import (
    decision_label,
    score_approval,
    train_approval_model,
)
from formgrid.models.features import record_fields
from formgrid.models.imputation import impute, train_imputer
from formgrid.models.matching import match_variables
from formgrid.models.segments import segment_codes
from formgrid.operators.facts import active_records
from formgrid.operators.linkage import name_families, record_clusters
from formgrid.queries.common import read_facts
from formgrid.sources.tables import read_table, read_tables
from formgrid.storage.scratch import new_scratch_path, stage

# Training cutoff: models are trained on records created before this time and score the rest.
TRAIN_BEFORE = datetime(2022, 7, 1)


def linked_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active records transitively linked by code, identifier or email address."""
    tables = read_tables(spark, data_dir)
    return record_clusters(tables.records, tables.persons)


def variable_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled variants of variable names under the most frequent spelling."""
    return name_families(read_table(spark, data_dir, "record_attributes"))


def cross_source_variable_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match variables to their likely equivalents in sources that do not use the same name."""
    return match_variables(read_facts(spark, data_dir))


def form_segments(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster codes by which variables they have, and write each segment's fill rates."""
    return segment_codes(
        read_facts(spark, data_dir), new_scratch_path(spark, "segments"), k
    )


def status_prediction(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train and save a model on older, decided records; score newer ones' approval probability."""
    tables = read_tables(spark, data_dir)
    model_dir = new_scratch_path(spark, "approval-model")
    fields = stage(record_fields(tables.attributes), "fields")
    training_records, scoring_records = _split_by_time(
        active_records(tables.records), train_before
    )
    train_approval_model(training_records, fields, model_dir)
    scored = score_approval(scoring_records, fields, model_dir)
    return scored.select(*RECORD, decision_label().alias("label"), "score")


def numeric_cell_imputation(
    spark: SparkSession,
    data_dir: str,
    target: str = "prima_mensual",
    required_variable: str = "plan",
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Impute the numeric ``target`` variable for newer records that have ``required_variable``."""
    tables = read_tables(spark, data_dir)
    model_dir = new_scratch_path(spark, "imputer")
    fields = stage(record_fields(tables.attributes), "fields")
    required_fields = fields.filter(F.col("variable") == required_variable)
    records = active_records(tables.records).join(required_fields, RECORD, "left_semi")
    training_records, scoring_records = _split_by_time(records, train_before)
    train_imputer(training_records, fields, target, model_dir)
    return impute(scoring_records, fields, target, model_dir)


def _split_by_time(records: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("creation_date") < timestamp_ntz_literal(cutoff)
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)
