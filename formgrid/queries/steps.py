"""Individual report steps as standalone queries, for tracing a row or value through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions import text
from formgrid.functions.slots import DEFAULT_SCHEDULE
from formgrid.keys import (
    CELL_KEY,
    CHANGE_KEY,
    CODE_KEY,
    COLUMN_KEY,
    OWNER_ORDER,
    PERSON_FIELDS,
    RECORD,
)
from formgrid.operators import catalog, facts
from formgrid.operators.changes import assign_slots
from formgrid.operators.layout import facts_with_owner_rows
from formgrid.queries.common import WITH_CHANGES, WITH_REPORT, read_catalog
from formgrid.sources.tables import read_table, read_tables

ACTIVE_RECORDS_SQL = """
SELECT id AS record_id, source, classification_id, code, creation_date, status, identifier
FROM case_records
WHERE active = 1
"""


def active_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with ``active = 1``."""
    return facts.active_records(read_table(spark, data_dir, "case_records"))


ACTIVE_ATTRIBUTES_SQL = """
SELECT seq, source, record_id, group_name, name AS variable, value
FROM record_attributes
WHERE active = 1
"""


def active_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute rows with ``active = 1``."""
    return facts.active_attributes(read_table(spark, data_dir, "record_attributes"))


JOIN_CLASSIFICATION_SQL = """
SELECT r.source, c.name AS country, r.id AS record_id, code, creation_date, status, identifier
FROM case_records r
JOIN classifications c ON c.source = r.source AND c.id = r.classification_id
WHERE active = 1
"""


def join_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active records to their classification to add the country."""
    classifications = read_table(spark, data_dir, "classifications")
    joined = facts.join_classification(active_records(spark, data_dir), classifications)
    return joined.select(*facts.RECORD_FIELDS)


JOIN_PERSON_SQL = """
SELECT r.source, record_id, code, name, father_last_name, mother_last_name, email, phone_number
FROM case_records r
JOIN record_persons p ON p.source = r.source AND p.record_id = r.id
WHERE active = 1
"""


def join_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active records to persons, returning one row per record and person."""
    records = active_records(spark, data_dir).select(*RECORD, "code")
    joined = facts.join_person(records, read_table(spark, data_dir, "record_persons"))
    return joined.select(*RECORD, "code", *PERSON_FIELDS)


JOIN_ATTRIBUTES_SQL = """
SELECT r.source, record_id, code, group_name, name AS variable, value, seq
FROM case_records r
JOIN record_attributes a ON a.source = r.source AND a.record_id = r.id
WHERE r.active = 1 AND a.active = 1
"""


def join_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active records to their active attribute rows, returning one row per match."""
    records = active_records(spark, data_dir).select(*RECORD, "code")
    joined = facts.join_attributes(records, active_attributes(spark, data_dir))
    return joined.select(*RECORD, "code", *facts.ATTRIBUTE_FIELDS)


FIRST_ROW_LOOKUP_SQL = f"""{WITH_REPORT}
SELECT source, code, variable, value, seq, o.creation_date, o.country, o.status
FROM facts JOIN owners o USING (source, code)
"""


def first_row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each value to its owner row, the first report row with the same code."""
    joined = facts_with_owner_rows(read_tables(spark, data_dir))
    return joined.select(*CELL_KEY, "value", "seq", *OWNER_ORDER)


FIRST_COLUMN_LOOKUP_SQL = f"""{WITH_REPORT}
SELECT source, code, f.group_name, variable, value, seq, column_no, header
FROM facts f JOIN first_columns USING (source, variable)
"""


def first_column_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each value to the lowest-numbered column for its variable."""
    tables = read_tables(spark, data_dir)
    catalog_df = catalog.discover_catalog(facts.used_variables(tables))
    joined = catalog.join_catalog(facts.report_facts(tables), catalog_df)
    return joined.select(*CODE_KEY, *facts.ATTRIBUTE_FIELDS, "column_no", "header")


DISTINCT_VARIABLES_SQL = (
    f"{WITH_REPORT} SELECT source, group_name, variable, alias FROM catalog"
)


def distinct_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct groups and variables used by reported records."""
    variables = catalog.distinct_variables(
        facts.used_variables(read_tables(spark, data_dir))
    )
    return variables.withColumn("alias", text.truncate_alias("variable"))


ORDERED_HEADERS_SQL = f"""{WITH_REPORT}
SELECT source, list(header ORDER BY column_no) AS headers FROM catalog GROUP BY source
"""


def ordered_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's attribute headers in column order."""
    return catalog.ordered_headers(read_catalog(spark, data_dir))


TRUNCATE_ALIAS_SQL = """
SELECT source, name AS variable, left(name, 100) AS alias, count(*) AS n_rows
FROM record_attributes
GROUP BY ALL
"""


def truncate_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each variable name in the attribute table to the maximum alias length."""
    attributes = read_table(spark, data_dir, "record_attributes")
    variable_counts = attributes.groupBy(
        "source", F.col("name").alias("variable")
    ).count()
    alias = text.truncate_alias("variable").alias("alias")
    return variable_counts.select(
        "source", "variable", alias, F.col("count").alias("n_rows")
    )


COLUMN_HEADER_SQL = (
    f"{WITH_REPORT} SELECT source, group_name, variable, header FROM catalog"
)


def column_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column header for each group and variable."""
    return read_catalog(spark, data_dir).select(*COLUMN_KEY, "header")


BLANK_NULLS_SQL = """
SELECT seq, source, record_id, group_name, name AS variable, coalesce(value, '') AS value
FROM record_attributes
WHERE active = 1
"""


def blank_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active attribute rows with null values replaced by empty strings, as in a report."""
    return active_attributes(spark, data_dir).withColumn(
        "value", text.null_to_empty("value")
    )


TIMESTAMP_TEXT_SQL = """
SELECT source, id AS record_id, creation_date,
       strftime(creation_date, '%m/%d/%Y %H:%M:%S') AS created
FROM case_records
"""


def timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's creation date as it appears in a report."""
    records = read_table(spark, data_dir, "case_records").withColumnRenamed(
        "id", "record_id"
    )
    created = text.format_timestamp("creation_date").alias("created")
    return records.select(*RECORD, "creation_date", created)


def _read_changes_with_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_slots(
        read_table(spark, data_dir, "attribute_changes"), DEFAULT_SCHEDULE
    )


LOCAL_TIME_SQL = f"{WITH_CHANGES} SELECT source, seq, local_time FROM changes"


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's timestamp in the schedule's time zone."""
    return _read_changes_with_slots(spark, data_dir).select(*CHANGE_KEY, "local_time")


NEXT_SLOT_SQL = f"{WITH_CHANGES} SELECT source, seq, slot FROM changes"


def next_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first schedule slot whose report includes each change."""
    return _read_changes_with_slots(spark, data_dir).select(*CHANGE_KEY, "slot")


SLOT_GAP_SQL = f"""{WITH_CHANGES}
SELECT source, seq, following_slot, date_diff('second', slot, following_slot) AS gap_seconds
FROM changes
"""


def slot_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap in seconds between each change's slot and the following slot."""
    return _read_changes_with_slots(spark, data_dir).select(
        *CHANGE_KEY, "following_slot", "gap_seconds"
    )


SLOT_DAYPART_SQL = f"{WITH_CHANGES} SELECT source, seq, daypart FROM changes"


def slot_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each change's slot as morning or afternoon."""
    return _read_changes_with_slots(spark, data_dir).select(*CHANGE_KEY, "daypart")


REPORT_FILE_NAME_SQL = f"""{WITH_CHANGES}
SELECT source, seq, file_name FROM changes WHERE slot IS NOT NULL
"""


def report_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name of the first workbook that includes each timestamped change."""
    changes = _read_changes_with_slots(spark, data_dir).filter(
        F.isnotnull("local_time")
    )
    return changes.select(
        *CHANGE_KEY, text.report_file_name("source", "slot").alias("file_name")
    )
