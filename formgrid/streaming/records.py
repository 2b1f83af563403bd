"""Streaming jobs that process record changes.

Both jobs publish a batch's output before merging the batch into the record store, so a replayed
batch sees the records in their pre-batch state. Stored rows are looked up by key, so a batch
reads only the affected rows instead of scanning the full tables.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions.conditions import any_null
from formgrid.keys import CELL_KEY, CODE_KEY, OWNER_ORDER, RECORD
from formgrid.operators.cells import last_values, latest_per_key
from formgrid.operators.changes import cell_changes, extracted_versions
from formgrid.operators.facts import (
    REQUIRED_RECORD_FIELDS,
    active_records,
    join_classification,
)
from formgrid.operators.layout import owner_rows
from formgrid.plans.stores import RecordStore
from formgrid.sources.tables import Tables
from formgrid.storage.scratch import staged
from formgrid.storage.tables import BatchTable, UpsertTable
from formgrid.streaming.job import StreamJob


class RecordJob(StreamJob):
    """Base class for jobs that maintain each record's current state, seeded from an extract."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.classifications = BatchTable(spark, f"{job_dir}/classifications")
        self.records = RecordStore(spark, f"{job_dir}/records")

    def load(self, tables: Tables) -> None:
        """Load the initial state from an extract if the record store does not exist yet."""
        if not self.records.table.exists():
            self.classifications.replace(tables.classifications)
            self._seed(tables)
            self.records.load(tables.records)

    @abstractmethod
    def _seed(self, tables: Tables) -> None:
        """Write the job-specific initial state."""

    def _classified(self, records: DataFrame) -> DataFrame:
        return join_classification(active_records(records), self.classifications.read())


class StatusCounts(RecordJob):
    """Maintains running counts of active records per country and status.

    A record that changes group decrements its old group and increments its new one, so unchanged
    records are never recounted.
    """

    logs = ("record_changes",)
    GROUP = ["source", "country", "status"]

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.counts = BatchTable(spark, f"{job_dir}/counts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = self._effects(self.records.moves(batch_df))
        self.counts.replace(
            self._total(self.counts.read().unionByName(deltas)), batch_id
        )
        self.records.apply(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _seed(self, tables: Tables) -> None:
        inserts = extracted_versions(tables.records).withColumn("sign", F.lit(1))
        self.counts.replace(self._total(self._effects(inserts)))

    def _effects(self, signed_records: DataFrame) -> DataFrame:
        eligible = self._classified(signed_records).filter(~any_null(self.GROUP))
        sign = F.col("sign").cast("long")
        n_changed = F.when(F.isnotnull("last_seq"), sign).otherwise(0)
        return eligible.select(
            *self.GROUP, sign.alias("n_records"), n_changed.alias("n_changed")
        )

    def _total(self, deltas: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_records", "n_changed"))
        return deltas.groupBy(*self.GROUP).agg(*sums).filter(F.col("n_records") > 0)


class LiveReport(RecordJob):
    """Maintains report cells from the record and attribute streams, regardless of arrival order.

    Stream-stream joins cannot retract rows, but a value must be removed when its code has no active
    record and restored when it has one again. Both logs are therefore merged into stored tables,
    and each batch republishes the affected codes. A cell with no owner row acts as a tombstone.
    """

    logs = ("record_changes", "attribute_changes")
    ROW_STATE = [*OWNER_ORDER, "value"]

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.with_person = BatchTable(spark, f"{job_dir}/with-person", index=RECORD)
        self.cells = UpsertTable(
            spark, f"{job_dir}/cells", CELL_KEY, last_values, index=CODE_KEY
        )
        self.report = UpsertTable(
            spark,
            f"{job_dir}/report",
            CELL_KEY,
            lambda df: latest_per_key(df, CELL_KEY, ["batch", *self.ROW_STATE]),
        )

    def load(self, tables: Tables) -> None:
        super().load(tables)
        self.records.index_codes()

    def prepare(
        self, record_changes: DataFrame, attribute_changes: DataFrame
    ) -> DataFrame:
        records = record_changes.select(F.struct("*").alias("record"))
        cell = F.struct(*CELL_KEY, "seq", "value").alias("cell")
        cells = cell_changes(attribute_changes).select(cell)
        return records.unionByName(cells, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.filter(F.isnotnull("record")).select("record.*")
        cells = batch_df.filter(F.isnotnull("cell")).select("cell.*")
        deltas = self.records.moves(records).filter(F.isnotnull("code"))
        self.cells.upsert(cells, batch_id)
        with (
            staged(
                cells.select(*CODE_KEY).union(deltas.select(*CODE_KEY)).distinct(),
                "codes",
            ) as affected_codes,
            staged(
                self.records.holders(affected_codes, records), "holders"
            ) as affected_records,
        ):
            complete = self._classified(affected_records).filter(
                ~any_null(REQUIRED_RECORD_FIELDS)
            )
            with_person = self.with_person.find(active_records(affected_records))
            owners = owner_rows(complete.join(with_person, RECORD))
            updates = self.cells.lookup(affected_codes).join(owners, CODE_KEY, "left")
            self.report.upsert(
                updates.withColumn("batch", F.lit(batch_id).cast("long")), batch_id
            )
        self.records.apply(records, batch_id)

    def read(self) -> DataFrame:
        return (
            self.report.read()
            .filter(F.isnotnull("country"))
            .select(*CELL_KEY, *self.ROW_STATE)
        )

    def _seed(self, tables: Tables) -> None:
        self.with_person.replace(tables.persons.select(*RECORD).distinct())
