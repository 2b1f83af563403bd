from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from formgrid.llm.exchange import Exchange

FIELDS = {"tags": "<u4", "counts": "<u4"}

# Per-row shuffle overhead: a length prefix, a null bitmap, and one 8-byte slot per column.
ROW_BYTES = 4 + 8 + 5 * 8


def partition_by_receiver(tables: list[pa.Table]) -> list[pa.Table]:
    combined = pa.concat_tables(tables)
    return [
        combined.filter(pc.field("to") == receiver)
        for receiver in combined["to"].unique()
    ]


@pytest.mark.parametrize("fan_out", [100, 4])
def test_delivers_all_records_with_sender_id(fan_out):
    exchange, rng, sent, tables = (
        Exchange(23, FIELDS, fan_out),
        np.random.default_rng(0),
        Counter(),
        [],
    )
    for sender in range(23):
        receivers, tags = rng.integers(0, 23, 10 * sender), rng.integers(
            0, 2**32, 10 * sender
        )
        tables.append(exchange.pack(sender, receivers, tags=tags, counts=tags % 7))
        sent.update(
            (receiver, sender, tag, tag % 7) for receiver, tag in zip(receivers, tags)
        )
    if exchange.is_relayed:
        tables = list(map(exchange.relay, partition_by_receiver(tables)))
    received = (
        (table["to"][0].as_py(), exchange.unpack(table))
        for table in partition_by_receiver(tables)
    )
    assert (
        Counter(
            (receiver, *record)
            for receiver, fields in received
            for record in zip(*fields)
        )
        == sent
    )


@pytest.mark.parametrize("n_groups", [100, 10_000, 250_000, 25_000_000])
def test_shuffle_bytes_per_record_are_bounded_for_any_group_count(n_groups):
    receivers = np.random.default_rng(1).integers(0, n_groups, 350_000)
    packed = Exchange(n_groups, FIELDS).pack(
        7, receivers, tags=receivers, counts=receivers
    )
    payload_bytes = sum(
        pc.sum(pc.binary_length(column)).as_py() for column in packed.columns[2:]
    )
    assert payload_bytes + ROW_BYTES * len(packed) < 11 * len(receivers)
