"""Small test datasets. All people, addresses and corrupted strings are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from formgrid.sources.tables import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, user_id bigint, event_type string, props string",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_NAMES = [
    *("age", "Age", "age ", " age", "addr.city", "a`b", "1_age", "Status", "Code", ""),
    *(
        "tab\t<&>",
        "line\nfeed",
        "${java.version}",
        "_x0041_",
        "\U0001f4ce",
        "\uff03 no",
    ),
    *("q" * 100 + "1", "q" * 100 + "2", "\U0001fa7a" * 101, "phone", "phones", "fones"),
]

EDGE_CASE_VALUES = [
    *(
        "",
        " ",
        "007",
        "+3",
        ".5",
        "5.",
        "-0",
        "1e5",
        "1e999",
        "1e-999",
        "NaN",
        "12d",
        "\t8\n",
    ),
    *(
        "1,234.5",
        "1.234,50",
        "12,5",
        "1234567890123456789",
        "\u0661\u0662",
        "5\u2028",
        "7\x0b",
    ),
    *(
        "2021-02-28",
        "2021-02-30",
        "0000-01-01",
        "0001-01-01",
        "=1+1",
        "a & <b>",
        "&lt;",
        "]]>",
    ),
    *(
        "nul\x00",
        "\x01",
        "cr\r\nlf",
        "_x000A_",
        "_x0041\x02",
        "\ufffe",
        "</row>",
        '<c r="A1">',
    ),
    *("yes", "no", "yes", "no", "\U0001f600"),
]


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to a Parquet file in ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in ALL_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in ALL_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_person_row(
    source: str, record_id: int | None, email: str | None = None
) -> tuple:
    return (record_id, source, "Ana", "Paz", None, email, None)


def make_example_dataset() -> dict[str, list[tuple]]:
    """Build a small dataset that covers every filtering and overwrite rule."""
    return {
        "report_sources": [("B", 2), ("A", 1), ("C", 3)],
        "classifications": [
            (1, "A", "North"),
            (2, "A", "South"),
            (1, "B", "East"),
            (1, "C", "West"),
        ],
        "case_records": [
            (1, "A", 1, "R1", datetime(2024, 1, 1, 8), "open", None, 1),
            (2, "A", 1, "R2", datetime(2024, 1, 2, 9, 30), "done", None, 1),
            (3, "A", 2, "R2", datetime(2024, 1, 3, 14), "open", None, 1),
            (4, "A", 1, "R4", datetime(2024, 1, 4), "open", None, 0),
            (5, "A", 1, "R5", datetime(2024, 1, 5), "open", None, 1),
            (6, "A", 1, "R6", datetime(2024, 1, 6), "open", None, 1),
            (7, "A", 9, "R7", datetime(2024, 1, 7), "open", None, 1),
            (1, "B", 1, "R1", datetime(2024, 2, 1), "open", None, 1),
            (1, "C", 1, "R1", datetime(2024, 3, 1), "open", None, 0),
        ],
        "record_persons": [
            *(make_person_row("A", record_id) for record_id in (1, 1, 2, 3, 4, 6, 7)),
            make_person_row("B", 1),
            make_person_row("C", 1),
        ],
        "record_attributes": [
            (1, "A", 1, "Basic", "age", "30", 1),
            (2, "A", 1, "Basic", "age", "31", 1),
            (3, "A", 1, "Basic", "age", "99", 0),
            (4, "A", 1, "Home", "phone", "0123", 1),
            (5, "A", 1, "Work", "phone", "0456", 1),
            (6, "A", 2, "Basic", "age", "40", 1),
            (7, "A", 2, "Basic", "age", None, 1),
            (8, "A", 3, "Home", "addr.city", "Lima", 1),
            (9, "A", 4, "Basic", "ghost", "x", 1),
            (10, "A", 5, "Basic", "ghost", "x", 1),
            (11, "A", 6, "Basic", "ghost", "x", 0),
            (12, "A", 7, "Basic", "ghost", "x", 1),
            (1, "B", 1, "Money", "income", "1,234.5", 1),
            (1, "C", 1, "Basic", "age", "20", 1),
        ],
    }


def make_reportable_records(
    fields: dict[tuple[str, int], dict[str, str | None]],
) -> dict[str, list[tuple]]:
    """Build reportable records from a mapping of ``(source, id)`` to variable values."""
    sources = sorted({source for source, _ in fields})
    return {
        "report_sources": [
            (source, order) for order, source in enumerate(sources, start=1)
        ],
        "classifications": [(1, source, "Land") for source in sources],
        "case_records": [
            (
                n,
                source,
                1,
                f"R{n}",
                datetime(2024, 1, 1) + timedelta(seconds=n),
                "open",
                None,
                1,
            )
            for source, n in fields
        ],
        "record_persons": [make_person_row(source, n) for source, n in fields],
        "record_attributes": [
            (1, source, n, "Form", variable, value, 1)
            for (source, n), values in fields.items()
            for variable, value in values.items()
        ],
    }


def awkward(seed: int) -> dict[str, list[tuple]]:
    """Generate tables with nulls, ties, duplicates, shared codes, edge-case text and a hot key."""
    rng = random.Random(seed)
    pick = rng.choice
    sources = ["A", "A", "a", "Isla d'Or/%20:x", "", "unlisted"]
    ids = [*range(1, 22), -70, 2**40, 2**63 - 1]
    codes = ["R1", "r1", "R1 ", "", "007", *(f"C{n}" for n in range(8))]
    groups = ["Basic", "Home", "Área", ""]
    creation_times = [
        *(datetime(2021, 10, 3, 2, 15), datetime(2022, 1, 1), datetime(2022, 4, 24, 6)),
        *(
            datetime(2022, 10, 21, 11),
            datetime(2022, 10, 21, 11, 0, 0, 1),
            datetime(2022, 10, 25),
        ),
    ]

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_active_flag():
        return 1 if rng.random() < 0.88 else pick([0, 2, None])

    def random_record_fields():
        return (
            maybe_null(pick([1, 1, 2, 2, 3, 3, 4, 9])),
            maybe_null(pick(codes)),
            maybe_null(pick(creation_times)),
            maybe_null(pick(["Aprobado", "Rechazado", ""])),
            maybe_null(pick(["", "R1", *(f"ID{n}" for n in range(60))])),
            random_active_flag(),
        )

    def random_timestamp():
        offset = timedelta(hours=rng.randrange(96), microseconds=pick([0, 0, 1]))
        return datetime(2022, 10, 29) + offset

    def random_change(seq):
        is_hot_key = rng.random() < 0.33
        source = pick(sources)
        code = maybe_null(pick([*codes, "new"]))
        variable = pick(EDGE_CASE_NAMES)
        return (
            seq * 1_000_003,
            *(("A", "R1") if is_hot_key else (source, code)),
            maybe_null(pick([*groups, "Later"])),
            "age" if is_hot_key else maybe_null(pick([variable] * 9 + ["later"])),
            maybe_null(pick(["yes", "no", ""] if is_hot_key else EDGE_CASE_VALUES)),
            maybe_null(random_timestamp()),
            random_timestamp() + timedelta(hours=pick([0, 0, 60])),
        )

    def random_attribute():
        record_key = (
            ("A", 0)
            if rng.random() < 0.33
            else (pick(sources), maybe_null(pick([*ids, 30, 99])))
        )
        texts = (
            maybe_null(pick(choices))
            for choices in (groups, EDGE_CASE_NAMES, EDGE_CASE_VALUES)
        )
        return (rng.randrange(6), *record_key, *texts, random_active_flag())

    def with_duplicates(rows):
        rows = [*rows, *rng.sample(rows, len(rows) // 8)]
        return rng.sample(rows, len(rows))

    labels = sorted(set(sources))
    emails = [
        None,
        "",
        "none",
        " A@mail.test",
        *(f"{c}@mail.test" for c in "abcdefghijklmnopqrstu"),
    ]
    return {
        "report_sources": [
            (label, n) for n, label in enumerate(["idle", *labels[:-1]])
        ],
        "classifications": [
            (n, source, name)
            for source in labels
            for n, name in enumerate(["North", "0800", "North", None], start=1)
        ],
        "case_records": [
            (0, "A", 1, "R1", creation_times[1], "Aprobado", None, 1),
            *(
                (n, source, *random_record_fields())
                for source in labels
                for n in rng.sample(ids, len(ids) - 2)
            ),
        ],
        "record_persons": with_duplicates(
            [make_person_row("A", 0), (0, "A", None, None, None, None, None)]
            + [
                make_person_row(
                    pick(labels), maybe_null(pick([*ids, 30, 99])), pick(emails)
                )
                for _ in range(300)
            ]
        ),
        "record_attributes": with_duplicates(
            [(9, "A", 0, "Basic", "essay", "\U0001f600<" * 20_000, 1)]
            + [random_attribute() for _ in range(1200)]
        ),
        "attribute_changes": with_duplicates(
            [random_change(seq) for seq in range(-5, 500)]
        ),
        "record_changes": with_duplicates(
            [
                (
                    seq,
                    pick(sources),
                    pick([*ids, 30]),
                    *random_record_fields(),
                    random_timestamp(),
                )
                for seq in range(-5, 120)
            ]
        ),
        "events": with_duplicates(
            [
                (
                    rng.randrange(9),
                    *(
                        maybe_null(pick(choices))
                        for choices in (ids, EDGE_CASE_NAMES, EDGE_CASE_VALUES)
                    ),
                )
                for _ in range(400)
            ]
        ),
    }
