"""Data quality checks on the inputs and audits of the data excluded from a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formgrid.errors import NullFieldError
from formgrid.functions.conditions import any_null, first_matching_label
from formgrid.keys import CELL_KEY, RECORD
from formgrid.operators.bounded import union_all
from formgrid.operators.cells import is_last_value_filled
from formgrid.operators.facts import (
    REQUIRED,
    REQUIRED_ATTRIBUTE_FIELDS,
    REQUIRED_RECORD_FIELDS,
    active_attributes,
    active_records,
    country_lookup,
    is_active,
    join_classification,
)
from formgrid.operators.skew import lookup_join
from formgrid.sources.tables import Tables

# Maps each child table to its foreign key column and the parent table whose id it references.
FOREIGN_KEYS = {
    "case_records": ("classification_id", "classifications"),
    "record_persons": ("record_id", "case_records"),
    "record_attributes": ("record_id", "case_records"),
}


def flag_null_fields(facts: DataFrame) -> DataFrame:
    """Add ``null_fields``, listing the null required fields, and an ``outcome`` to partition by."""
    names = F.concat_ws(",", *(F.when(F.isnull(name), name) for name in REQUIRED))
    outcome = F.when(any_null(REQUIRED), "quarantine").otherwise("valid")
    return facts.withColumns(
        {"null_fields": F.when(any_null(REQUIRED), names), "outcome": outcome}
    )


def valid_facts(flagged_facts: DataFrame) -> DataFrame:
    """Return the facts that passed the null check."""
    return flagged_facts.filter(F.col("outcome") == "valid").drop(
        "outcome", "null_fields"
    )


def quarantined_facts(flagged_facts: DataFrame) -> DataFrame:
    """Return the facts that failed the null check, with their ``null_fields``."""
    return flagged_facts.filter(F.col("outcome") == "quarantine").drop("outcome")


def raise_on_null_fields(flagged_facts: DataFrame) -> None:
    """Raise ``NullFieldError``, naming the field, if any fact has a null required field."""
    invalid_row = (
        quarantined_facts(flagged_facts).select(*RECORD, "seq", "null_fields").first()
    )
    if invalid_row:
        raise NullFieldError(
            f"null {invalid_row.null_fields} in source {invalid_row.source!r}, "
            f"record {invalid_row.record_id}, seq {invalid_row.seq}"
        )


def record_states(tables: Tables) -> DataFrame:
    """Return every record with its ``code``, ``obstacle`` and ``has_null`` flag.

    ``obstacle`` is the first record-level exclusion reason that applies, if any.
    """
    classified = country_lookup(tables.classifications).withColumn(
        "classified", F.lit(True)
    )
    records_with_person = (
        tables.persons.select(*RECORD).distinct().withColumn("held", F.lit(True))
    )
    records = tables.records.withColumnRenamed("id", "record_id")
    records = lookup_join(records, classified, ["source", "classification_id"], "left")
    drop_reason = first_matching_label(
        {
            "inactive": ~is_active(),
            "unclassified": F.isnull("classified"),
            "no_person": F.isnull("held"),
        }
    )
    return records.join(records_with_person, RECORD, "left").select(
        *RECORD,
        "code",
        drop_reason.alias("obstacle"),
        any_null(REQUIRED_RECORD_FIELDS).alias("has_null"),
    )


def dropped_records(tables: Tables) -> DataFrame:
    """Return the records excluded from all reports, each with the first ``reason`` that applies."""
    attributes = active_attributes(tables.attributes).groupBy(*RECORD)
    usable_flags = attributes.agg(
        F.bool_or(~any_null(REQUIRED_ATTRIBUTE_FIELDS)).alias("usable")
    )
    fallback_reason = first_matching_label(
        {
            "no_active_attribute": F.isnull("usable"),
            "null_field": F.col("has_null") | ~F.col("usable"),
        }
    )
    return (
        record_states(tables)
        .join(usable_flags, RECORD, "left")
        .select(
            *RECORD, "code", F.coalesce("obstacle", fallback_reason).alias("reason")
        )
        .filter(F.isnotnull("reason"))
    )


def count_attribute_outcomes(tables: Tables) -> DataFrame:
    """Count all attribute rows by source and outcome (``fate``) in a single scan."""
    attributes = tables.attributes.withColumnRenamed("name", "variable")
    drop_reason = first_matching_label(
        {
            "inactive": ~is_active(),
            "no_record": F.isnull("has_null"),
            "record_dropped": F.isnotnull("obstacle"),
            "null_field": F.col("has_null") | any_null(REQUIRED_ATTRIBUTE_FIELDS),
        }
    )
    df = lookup_join(attributes, record_states(tables), RECORD, "left").withColumn(
        "loss", drop_reason
    )
    is_eligible = F.isnull("loss")
    groups = (
        df.withColumns(
            {key: F.when(is_eligible, F.col(key)) for key in ("code", "variable")}
        )
        .groupBy(*CELL_KEY, "loss")
        .agg(F.count("*").alias("n"), is_last_value_filled().alias("shown"))
    )
    latest_outcome = F.when(F.col("shown"), "shown").otherwise("blank")
    eligible_counts = F.create_map(
        latest_outcome, F.lit(1), F.lit("overwritten"), F.col("n") - 1
    )
    outcome_counts = F.when(is_eligible, eligible_counts).otherwise(
        F.create_map("loss", "n")
    )
    return (
        groups.select("source", F.explode(outcome_counts).alias("fate", "n"))
        .filter(F.col("n") > 0)
        .groupBy("source", "fate")
        .agg(F.sum("n").alias("n_rows"))
    )


def dangling_ids(tables: Tables) -> DataFrame:
    """Return foreign keys with no parent in the same source, with ``problem`` and ``n_rows``."""
    tables_by_name = tables.by_name()

    def check_foreign_key(
        child_table: str, fk_col: str, parent_table: str
    ) -> DataFrame:
        parent_keys = tables_by_name[parent_table].select("source", "id")
        all_parent_ids = (
            parent_keys.select("id").distinct().withColumn("elsewhere", F.lit(True))
        )
        references = tables_by_name[child_table].groupBy(
            "source", F.col(fk_col).alias("id")
        )
        problem = first_matching_label(
            {
                "null_id": F.isnull("id"),
                "other_source": F.col("elsewhere"),
                "missing": F.lit(True),
            }
        )
        return (
            references.agg(F.count("*").alias("n_rows"))
            .join(parent_keys, ["source", "id"], "left_anti")
            .join(all_parent_ids, "id", "left")
            .withColumns({"table_name": F.lit(child_table), "problem": problem})
            .select("table_name", "source", "id", "problem", "n_rows")
        )

    return union_all(check_foreign_key(name, *fk) for name, fk in FOREIGN_KEYS.items())


def orphans(tables: Tables, dangling: DataFrame, table_name: str) -> DataFrame:
    """Return a child table's rows with a null or dangling foreign key, with their ``problem``."""
    df = tables.by_name()[table_name]
    fk_col = FOREIGN_KEYS[table_name][0]
    ids = dangling.filter(F.col("table_name") == table_name)
    ids = ids.select("source", F.col("id").alias(fk_col), "problem")
    problem = (
        F.when(F.isnull(fk_col), "null_id").otherwise(F.col("problem")).alias("problem")
    )
    labelled = lookup_join(df, ids, ["source", fk_col], "left").select(
        *df.columns, problem
    )
    return labelled.filter(F.isnotnull("problem"))


def control_totals(tables: Tables) -> DataFrame:
    """Compute control totals per source and table, to detect data lost or altered in a copy."""

    def compute_totals(table_name: str, df: DataFrame) -> DataFrame:
        fields = [field for field in df.schema if field.name != "source"]
        string_cols = [
            field.name for field in fields if isinstance(field.dataType, StringType)
        ]
        return df.groupBy("source", F.lit(table_name).alias("table_name")).agg(
            F.count("*").alias("n_rows"),
            F.sum(sum(F.isnull(field.name).cast("long") for field in fields)).alias(
                "n_nulls"
            ),
            F.sum(F.length(F.concat_ws("", *string_cols))).alias("n_chars"),
            F.min(fields[0].name).alias("min_id"),
            F.max(fields[0].name).alias("max_id"),
        )

    return union_all(compute_totals(name, df) for name, df in tables.by_name().items())


def source_sizes(tables: Tables) -> DataFrame:
    """Count rows per source in each table and in the join of all tables, without building it."""
    records = join_classification(
        active_records(tables.records), tables.classifications
    )
    persons = tables.persons.groupBy(*RECORD).agg(F.count("*").alias("persons"))
    values = (
        active_attributes(tables.attributes)
        .groupBy(*RECORD)
        .agg(F.count("*").alias("values"))
    )
    joined = records.join(persons, RECORD).join(values, RECORD)
    metrics = {
        "n_classifications": (tables.classifications, F.lit(1)),
        "n_records": (tables.records, F.lit(1)),
        "n_persons": (tables.persons, F.lit(1)),
        "n_attributes": (tables.attributes, F.lit(1)),
        "n_joined": (joined, F.col("persons") * F.col("values")),
    }
    counts = union_all(
        df.select(
            "source",
            *((weight if col == name else F.lit(0)).alias(col) for col in metrics),
        )
        for name, (df, weight) in metrics.items()
    )
    return counts.groupBy("source").agg(*(F.sum(name).alias(name) for name in metrics))
