"""SpreadsheetML cells as column expressions (ECMA-376, part 1, section 18.3).

Cell type inference, escaping and parsing run in the JVM, distributed across all tasks. Only the
ZIP container is handled in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formgrid.functions.conditions import all_matching_labels
from formgrid.functions.text import as_column
from formgrid.functions.values import parse_number

# Worksheet limits. The header uses one of the 1,048,576 available rows.
MAX_DATA_ROWS = 1_048_575
MAX_COLUMNS = 16_384
MAX_CELL_LENGTH = 32_767

# Placeholder for the row number until it is assigned. Escaped text never contains this character.
ROW_MARKER = "\x01"

_ILLEGAL_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_ESCAPE_SEQUENCE = "_x[0-9A-Fa-f]{4}_"
# Also escape carriage returns, which XML parsers normalize to line feeds, and any underscore that
# could start an escape sequence, even one that is only completed by escaping the next character.
_NEEDS_ESCAPE = rf"{_ILLEGAL_XML_CHARS}|\r|_(?=x[0-9A-Fa-f]{{4}})"
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

_TEXT_OPEN = '<is><t xml:space="preserve">'

# Tags make up most of a cell's size, so each tag sequence is also a one-character placeholder
# until the row is written.
_CELL = "\x02"
_NUMBER = "\x03"
_NUMBER_END = "\x04"
_STRING = "\x05"
_STRING_END = "\x06"
TAGS = {
    _CELL: '<c r="',
    _NUMBER: '"><v>',
    _NUMBER_END: "</v></c>",
    _STRING_END: "</t></is></c>",
    _STRING: f'" t="inlineStr">{_TEXT_OPEN}',
}


def check_cell_text(text: Column | str) -> Column:
    """Return the reasons why the text cannot be stored in a cell unchanged."""
    text = as_column(text)
    return all_matching_labels(
        {
            "too_long": F.length(text) > MAX_CELL_LENGTH,
            "illegal_character": text.rlike(_ILLEGAL_XML_CHARS),
            "escape_lookalike": text.rlike(_ESCAPE_SEQUENCE),
        }
    )


def column_letters(number: Column) -> Column:
    """Convert a column number to letters: 1 to ``A``, 27 to ``AA``, 16,384 to ``XFD``."""
    letters = [
        F.when(
            number >= offset,
            F.char(F.floor((number - offset) / place_value) % 26 + ord("A")),
        )
        for offset, place_value in ((703, 676), (27, 26), (1, 1))
    ]
    return F.concat_ws("", *letters)


def cell_xml(column_no: Column, text: Column, decimal_comma: bool = False) -> Column:
    """Build a cell's XML: a number if the text is numeric, else an inline string (never a formula).

    Returns null for null or empty text, since worksheets omit those cells. Tags are encoded with
    the placeholders in :data:`TAGS`.
    """
    number = parse_number(text, decimal_comma).cast("string")
    escaped_text = _escape(F.substring(text, 1, MAX_CELL_LENGTH))
    content = F.coalesce(
        F.concat(F.lit(_NUMBER), number, F.lit(_NUMBER_END)),
        F.concat(F.lit(_STRING), escaped_text, F.lit(_STRING_END)),
    )
    cell = F.concat(F.lit(_CELL), column_letters(column_no), F.lit(ROW_MARKER), content)
    return F.when(text != "", cell)


def split_cells(row: Column | str) -> Column:
    """Split a serialized row into cells for the ``read_*`` functions below."""
    fragments = F.split(row, '<c r="')
    return F.slice(fragments, 2, MAX_COLUMNS)


def read_column_number(cell: Column) -> Column:
    """Return the cell's 1-based column number."""
    first, second, third = (
        F.ascii(F.substring(cell, pos, 1)) - ord("A") + 1 for pos in (1, 2, 3)
    )
    two_letter_number = first * 26 + second
    number = F.when(second < 1, first).when(third < 1, two_letter_number)
    return number.otherwise(two_letter_number * 26 + third).cast("long")


def read_number(cell: Column) -> Column:
    """Return the value of a numeric cell, or null for a string cell."""
    return F.when(
        cell.contains("<v>"), _extract_tag_content(cell, "<v>").cast("double")
    )


def read_text(cell: Column) -> Column:
    """Return the text of a string cell, or null for a numeric cell."""
    return F.when(
        cell.contains("<is>"), _unescape(_extract_tag_content(cell, _TEXT_OPEN))
    )


def _extract_tag_content(cell: Column, opening_tag: str) -> Column:
    return F.substring_index(F.substring_index(cell, opening_tag, -1), "<", 1)


def _escape(text: Column) -> Column:
    def escape_first_char(segment: Column) -> Column:
        escaped = F.format_string(
            "_x%04X_%s", F.ascii(segment), F.substr(segment, F.lit(2))
        )
        return F.when(segment.rlike(rf"\A(?:{_NEEDS_ESCAPE})"), escaped).otherwise(
            segment
        )

    segments = F.transform(F.split(text, f"(?={_NEEDS_ESCAPE})"), escape_first_char)
    text = F.when(text.rlike(_NEEDS_ESCAPE), F.array_join(segments, "")).otherwise(text)
    for character, entity in _XML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        character = F.decode(F.unhex(F.substring(segment, 3, 4)), "UTF-16BE")
        return F.when(segment.startswith("_x"), character).otherwise(segment)

    segments = F.transform(
        F.regexp_extract_all(text, F.lit(f"{_ESCAPE_SEQUENCE}|_|[^_]+"), 0),
        unescape_segment,
    )
    text = F.when(text.contains("_x"), F.array_join(segments, "")).otherwise(text)
    for character, entity in reversed(_XML_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
