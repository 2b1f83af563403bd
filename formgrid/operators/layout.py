"""Report layout: the distinct report rows and the owner row that receives each code's values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.keys import CODE_KEY, OWNER_ORDER, PERSON_FIELDS, RECORD, ROW_KEY
from formgrid.operators.facts import (
    join_attributes,
    join_person,
    named_attributes,
    reported_records,
)
from formgrid.operators.skew import lookup_join, with_group_aggregates
from formgrid.sources.tables import Tables
from formgrid.storage.scratch import stage


def distinct_rows(records: DataFrame) -> DataFrame:
    """Deduplicate records or facts on the four fixed fields to get the report rows."""
    return records.select(*ROW_KEY).distinct()


def min_row_struct() -> Column:
    """Return an aggregate that selects the owner row's fixed fields as a struct named ``owner``."""
    # With a plain min, the optimizer would remove a distinct shared with other branches and rescan.
    fixed_fields = F.struct(*OWNER_ORDER)
    return F.min_by(fixed_fields, fixed_fields).alias("owner")


def owner_rows(report_rows: DataFrame) -> DataFrame:
    """Return each code's owner row, which is the report row that receives its values."""
    return (
        report_rows.groupBy(*CODE_KEY)
        .agg(min_row_struct())
        .select(*CODE_KEY, "owner.*")
    )


def mark_owners(report_rows: DataFrame) -> DataFrame:
    """Add ``is_owner`` to report rows.

    Aggregates and joins back on the full row key. A window partitioned by code would send all
    rows of a skewed code to a single task.
    """
    owners = owner_rows(report_rows).withColumn("is_owner", F.lit(True))
    return report_rows.join(owners, ROW_KEY, "left").fillna({"is_owner": False})


def join_owner_rows(values: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Join each value to the fixed fields of its code's owner row."""
    return lookup_join(values, owner_rows(report_rows), CODE_KEY)


def facts_with_owner_rows(tables: Tables) -> DataFrame:
    """Return each fact with the fixed fields of its code's owner row instead of its own record's.

    Owner rows are joined to the records before the only join with the attributes, so values are
    never shuffled by code.
    """
    records = stage(reported_records(tables), "records")
    records_with_owners = join_owner_rows(records.select(*RECORD, "code"), records)
    return join_attributes(records_with_owners, named_attributes(tables.attributes))


def row_contacts(records: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the distinct persons for each report row, with the row's contact count."""
    contacts = join_person(records, persons).select(*ROW_KEY, *PERSON_FIELDS).distinct()
    return with_group_aggregates(
        contacts, ROW_KEY, PERSON_FIELDS, n_contacts=(F.sum, F.lit(1))
    )
