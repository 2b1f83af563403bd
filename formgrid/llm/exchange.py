"""Exchange small records between numbered groups, packing them to reduce shuffle rows.

One row per sender-receiver pair is efficient only with few groups: with millions, nearly every
record would need its own row. Large numbers of groups are therefore arranged in a square grid, and
each record is routed through the relay in its receiver's row and its sender's column. This limits
the fan-out of each hop to the grid's side length and keeps rows densely packed at any scale.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from formgrid.llm.batches import find_run_starts

# Up to this many groups, a second hop would cost more bytes than sparsely packed rows do.
FAN_OUT = 1 << 15


class Exchange:
    """Routes records among ``n_groups`` groups. ``fields`` maps names to unsigned NumPy dtypes."""

    def __init__(
        self, n_groups: int, fields: Mapping[str, str], fan_out: int = FAN_OUT
    ):
        self._side = 1 if n_groups <= fan_out else isqrt(n_groups - 1) + 1
        # ``via`` holds the receiver's grid column before the relay, and the sender's grid row after.
        self._types = {**fields, "via": "<u2"} if self.is_relayed else dict(fields)
        self.schema = ", ".join(
            ["to long", "sender long", *(f"{name} binary" for name in self._types)]
        )

    @property
    def is_relayed(self) -> bool:
        """Whether records take two hops."""
        return self._side > 1

    def pack(
        self, sender: int, receivers: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Pack one group's records into rows matching :attr:`schema`."""
        grid_rows, grid_cols = np.divmod(receivers, self._side)
        return self._rows(
            sender,
            grid_rows * self._side + sender % self._side,
            fields | {"via": grid_cols},
        )

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Group packed rows by receiver (``to``), routing them through relays if needed."""
        if self.is_relayed:
            packed_df = packed_df.groupBy("to").applyInArrow(
                lambda table: self.relay(table), self.schema
            )
        return packed_df.groupBy("to")

    def relay(self, table: pa.Table) -> pa.Table:
        """Repack the rows at one relay by their final receiver."""
        relay_id = table["to"][0].as_py()
        senders, fields = self._records(table)
        receivers = relay_id - relay_id % self._side + fields["via"]
        return self._rows(relay_id, receivers, fields | {"via": senders // self._side})

    def unpack(self, table: pa.Table) -> list[np.ndarray]:
        """Unpack one receiver's records in deterministic order, as int64 arrays: senders, then fields."""
        senders, fields = self._records(table)
        if self.is_relayed:
            senders = fields.pop("via") * self._side + senders % self._side
        return [senders, *fields.values()]

    def _rows(
        self, sender: int, receivers: np.ndarray, fields: Mapping[str, np.ndarray]
    ) -> pa.Table:
        order = np.argsort(receivers, kind="stable")
        run_starts = find_run_starts(receivers[order])
        offsets = np.append(run_starts, len(order)).astype(np.int32)
        packed = {
            "to": receivers[order[run_starts]],
            "sender": np.full(len(run_starts), sender, np.int64),
        }
        for name, dtype in self._types.items():
            values = fields[name][order].astype(dtype)
            buffers = [
                None,
                pa.py_buffer(offsets * values.itemsize),
                pa.py_buffer(values),
            ]
            packed[name] = pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)
        return pa.table(packed)

    def _records(self, table: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        table = table.sort_by("sender")
        fields = {
            name: np.frombuffer(b"".join(table[name].to_pylist()), dtype).astype(
                np.int64
            )
            for name, dtype in self._types.items()
        }
        name, dtype = next(iter(self._types.items()))
        counts = pc.binary_length(table[name]).to_numpy() // np.dtype(dtype).itemsize
        return np.repeat(table["sender"].to_numpy(), counts), fields
