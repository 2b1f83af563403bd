"""Parse numbers and dates from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formgrid.functions.conditions import first_matching_label
from formgrid.functions.text import as_column

# A decimal with optional padding, sign, comma grouping and exponent. Java's \s is ASCII only.
# A cast alone is not enough: it accepts '12d' and 'NaN' and rejects '1,234.5'.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9][0-9,]*+(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Numeric precision of a spreadsheet cell.
MAX_SIGNIFICANT_DIGITS = 15


def parse_number(text: Column | str, decimal_comma: bool = False) -> Column:
    """Parse text as a finite double, returning null if it is invalid.

    With ``decimal_comma``, the decimal and thousands separators are swapped, as in ``1.234,50``.
    """
    text = _swap_separators(text) if decimal_comma else as_column(text)
    number = F.replace(text, F.lit(",")).try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_amount(text: Column | str) -> Column:
    """Parse a user-entered number, treating a comma before one or two final digits as a decimal comma."""
    has_decimal_comma = as_column(text).rlike(r",[0-9]{1,2}\s*\z")
    return parse_number(
        F.when(has_decimal_comma, _swap_separators(text)).otherwise(as_column(text))
    )


def _swap_separators(text: Column | str) -> Column:
    return F.translate(text, ".,", ",.")


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def cell_type(number: Column | str) -> Column:
    """Return ``'number'`` or ``'string'`` based on the result of :func:`parse_number`."""
    return F.when(F.isnotnull(number), "number").otherwise("string")


def number_loss_reason(text: Column | str) -> Column:
    """Return why storing the text as a number is lossy, or null if it is lossless or not numeric."""
    mantissa = F.regexp_extract(text, "[0-9,.]+", 0)
    integer_part = F.substring_index(mantissa, ".", 1)
    reason = first_matching_label(
        {
            "too_long": F.length(F.translate(mantissa, ",.", ""))
            > MAX_SIGNIFICANT_DIGITS,
            "leading_zero": integer_part.rlike("^0[0-9]"),
            "odd_comma": integer_part.contains(",")
            & ~integer_part.rlike("^[0-9]{1,3}(?:,[0-9]{3})++$"),
            "exponent": as_column(text).rlike("[eE]"),
        }
    )
    return F.when(parse_number(text).isNotNull(), reason)
