"""Text formatting for reports: headers, empty values, dates and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output formats: header width, date patterns, workbook name and fixed column headers.
ALIAS_LENGTH = 100
DATE_PATTERN = "MM/dd/yyyy"
TIME_PATTERN = "HH:mm:ss"
TIMESTAMP_PATTERN = f"{DATE_PATTERN} {TIME_PATTERN}"
FILE_NAME_TEMPLATE = "Reporte %s %s.xlsx"
FIXED_HEADERS = {
    "country": "Pais",
    "code": "Code",
    "creation_date": "CreationDate",
    "status": "Status",
}


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def null_to_empty(value: Column | str) -> Column:
    """Replace null with an empty string, since reports do not distinguish between them."""
    return F.coalesce(value, F.lit(""))


def truncate_alias(variable: Column | str) -> Column:
    """Truncate a variable name to ``ALIAS_LENGTH`` code points for use in a header."""
    return F.substring(variable, 1, ALIAS_LENGTH)


def column_header(column_no: Column | str, variable: Column | str) -> Column:
    """Build a ``<number>_<alias>`` header, which is unique even when aliases collide."""
    return F.concat(
        as_column(column_no).cast("string"), F.lit("_"), truncate_alias(variable)
    )


def parse_header_number(header: Column | str) -> Column:
    """Extract the leading column number from a header."""
    return F.substring_index(header, "_", 1).cast("long")


def parse_header_alias(header: Column | str) -> Column:
    """Extract the alias from a header. The alias may be empty or contain underscores."""
    return F.substr(header, F.instr(header, "_") + 1)


def format_timestamp(
    timestamp: Column | str, pattern: str = TIMESTAMP_PATTERN
) -> Column:
    """Format a wall-clock timestamp independently of the host's locale and time zone.

    ``date_format`` converts through the session time zone and shifts times that fall in a daylight
    saving gap. The CSV formatter leaves ``timestamp_ntz`` values unchanged.
    """
    options = {"timestampNTZFormat": pattern, "sep": "\t"}
    text = F.to_csv(F.struct(as_column(timestamp).cast("timestamp_ntz")), options)
    return F.when(F.isnotnull(timestamp), text)


def report_file_name(
    source: Column | str, slot: Column | str, pattern: str = DATE_PATTERN
) -> Column:
    """Build the workbook file name from the source and the slot's local date."""
    return F.format_string(
        FILE_NAME_TEMPLATE,
        source,
        F.translate(format_timestamp(slot, pattern), "/", "-"),
    )


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` uses the JVM locale for non-ASCII text."""
    return F.lower(F.collate(text, "UNICODE")).cast("binary").cast("string")


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase the text."""
    return lower_case(F.trim(text))


def collation_key(text: Column | str) -> Column:
    """Trim trailing spaces and lowercase the text to match a case-insensitive database collation."""
    return lower_case(F.rtrim(text))
