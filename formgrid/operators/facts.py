"""Join the four source tables into facts: one row per active attribute of a reported record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.functions.conditions import any_null
from formgrid.keys import CODE_KEY, COLUMN_KEY, PERSON_FIELDS, RECORD
from formgrid.operators.skew import salted_join, lookup_join
from formgrid.sources.tables import Tables

REQUIRED_RECORD_FIELDS = ["country", "code", "creation_date", "status"]
REQUIRED_ATTRIBUTE_FIELDS = ["group_name", "variable"]
REQUIRED = REQUIRED_RECORD_FIELDS + REQUIRED_ATTRIBUTE_FIELDS

RECORD_FIELDS = [
    "source",
    "country",
    "record_id",
    "code",
    "creation_date",
    "status",
    "identifier",
]
ATTRIBUTE_FIELDS = ["group_name", "variable", "value", "seq"]

# Record sets are stored as bitmaps, with one long per block of 64 consecutive ids.
BLOCK_KEY = ["source", "block"]

# Grouping key for one piece (salt bucket) of a record. The id is first because it sorts fastest.
PIECE_KEY = ["record_id", "piece", "is_whole", *CODE_KEY]


def is_active() -> Column:
    """Check whether ``active`` is 1. Any other value, including null, is inactive."""
    return F.col("active").eqNullSafe(1)


def active_records(records: DataFrame) -> DataFrame:
    """Return active records, with ``id`` renamed to ``record_id``."""
    return (
        records.filter(is_active()).withColumnRenamed("id", "record_id").drop("active")
    )


def active_attributes(attributes: DataFrame) -> DataFrame:
    """Return active attributes, with ``name`` renamed to ``variable``."""
    return (
        attributes.filter(is_active())
        .withColumnRenamed("name", "variable")
        .drop("active")
    )


def named_attributes(attributes: DataFrame) -> DataFrame:
    """Return active attributes with the non-null group and variable needed to map to a column."""
    return active_attributes(attributes).filter(~any_null(REQUIRED_ATTRIBUTE_FIELDS))


def country_lookup(classifications: DataFrame) -> DataFrame:
    """Build a lookup table from classification id to country.

    Grouping tells the optimizer that the join key is unique. Otherwise it would estimate the size
    of the classified records as the product of both join inputs.
    """
    grouped = classifications.groupBy("source", F.col("id").alias("classification_id"))
    return grouped.agg(F.min("name").alias("country"))


def join_classification(records: DataFrame, classifications: DataFrame) -> DataFrame:
    """Add each record's ``country``; unclassified records are dropped."""
    return lookup_join(
        records, country_lookup(classifications), ["source", "classification_id"]
    )


def join_person(records: DataFrame, persons: DataFrame) -> DataFrame:
    """Return one row per record and person, dropping records with no person."""
    return lookup_join(persons, records, RECORD)


def join_attributes(records: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join records to their attribute rows, tolerating skew in the number of rows per record."""
    return lookup_join(attributes, records, RECORD)


def facts_in_pieces(
    records: DataFrame, attributes: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Join like :func:`join_attributes`, so that grouping by :data:`PIECE_KEY` needs no shuffle.

    Hot records are salted into several pieces; all others have one. ``is_whole`` flags pieces that
    contain every fact for their code, so only the remaining pieces need a shuffle by code.
    Materialize ``records`` first, because it is read several times.
    """
    duplicate_codes = records.groupBy(*CODE_KEY).count().filter(F.col("count") > 1)
    has_unique_code = F.isnull("count").alias("is_whole")
    flagged = lookup_join(records, duplicate_codes, CODE_KEY, "left").select(
        *records.columns, has_unique_code
    )
    facts = salted_join(attributes, flagged, RECORD, census)
    is_whole = F.col("is_whole") & (F.col("n_pieces") == 1)
    return facts.withColumn("is_whole", is_whole).drop("n_pieces")


def semi_join_children(records: DataFrame, children: DataFrame) -> DataFrame:
    """Keep records with a child row, deduplicating child keys before the shuffle to limit skew."""
    return records.join(children.select(*RECORD).distinct(), RECORD, "left_semi")


def eligible_records(tables: Tables) -> DataFrame:
    """Return active, classified records with at least one person.

    Reports contain no person fields, so the persons table is used only as a filter.
    """
    classified = join_classification(
        active_records(tables.records), tables.classifications
    )
    return semi_join_children(classified, tables.persons).select(*RECORD_FIELDS)


def complete_records(tables: Tables) -> DataFrame:
    """Return eligible records whose four fixed report fields are all non-null."""
    return (
        eligible_records(tables)
        .filter(~any_null(REQUIRED_RECORD_FIELDS))
        .drop("identifier")
    )


def reported_records(tables: Tables) -> DataFrame:
    """Return the records that have facts. Cheaper than building facts when no values are needed."""
    return semi_join_children(
        complete_records(tables), named_attributes(tables.attributes)
    )


def used_variables(tables: Tables) -> DataFrame:
    """Return the facts' sources, groups and variables, with duplicates, as cheap catalog input."""
    column_bitmaps = record_bitmaps(named_attributes(tables.attributes), COLUMN_KEY)
    return variables_for_records(complete_records(tables), column_bitmaps)


def with_block(df: DataFrame) -> DataFrame:
    """Add ``block``, the bitmap block index of each row's record id."""
    return df.withColumn("block", F.shiftright("record_id", 6))


def record_bit() -> Column:
    """Return the bitmask for a record within its block."""
    return F.expr("shiftleft(1L, int(record_id & 63))")


def record_bitmaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a record bitmap (``members``) and row ``count`` for each key and block.

    Shuffles one row per key and block, regardless of the number of rows per record.
    """
    aggregates = F.bit_or(record_bit()).alias("members"), F.count("*").alias("count")
    return with_block(df).groupBy(*keys, "block").agg(*aggregates)


def variables_for_records(records: DataFrame, column_bitmaps: DataFrame) -> DataFrame:
    """Return column keys whose :func:`record_bitmaps` intersect ``records``, with duplicates."""
    record_masks = record_bitmaps(records, ["source"]).select(
        *BLOCK_KEY, F.col("members").alias("wanted")
    )
    overlap = F.col("members").bitwiseAND(F.col("wanted"))
    return (
        column_bitmaps.join(record_masks, BLOCK_KEY)
        .filter(overlap != 0)
        .select(*COLUMN_KEY)
    )


def checked_facts(tables: Tables) -> DataFrame:
    """Return all active attributes of eligible records, including rows with null fields."""
    records = eligible_records(tables).drop("identifier")
    return join_attributes(records, active_attributes(tables.attributes))


def report_facts(tables: Tables) -> DataFrame:
    """Return the facts used in reports: the :func:`checked_facts` with no null required fields."""
    return join_attributes(
        complete_records(tables), named_attributes(tables.attributes)
    )


def fact_view(tables: Tables) -> DataFrame:
    """Denormalize active, classified records with their persons and active attributes."""
    records = join_classification(
        active_records(tables.records), tables.classifications
    )
    records_with_persons = join_person(records.select(*RECORD_FIELDS), tables.persons)
    facts = join_attributes(records_with_persons, active_attributes(tables.attributes))
    return facts.select(*RECORD_FIELDS, *PERSON_FIELDS, *ATTRIBUTE_FIELDS)
