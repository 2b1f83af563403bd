"""Composite keys for report entities.

Ids, codes and sequence numbers are scoped to a source, so every key starts with ``source``.
"""

RECORD = ["source", "record_id"]
CODE_KEY = ["source", "code"]
VARIABLE_KEY = ["source", "variable"]
CHANGE_KEY = ["source", "seq"]
CELL_KEY = ["source", "code", "variable"]
COLUMN_KEY = ["source", "group_name", "variable"]
ROW_KEY = ["source", "country", "code", "creation_date", "status"]

# When report rows share a code, its values are assigned to the first row in this sort order.
OWNER_ORDER = ["creation_date", "country", "status"]

PERSON_FIELDS = [
    "name",
    "father_last_name",
    "mother_last_name",
    "email",
    "phone_number",
]
