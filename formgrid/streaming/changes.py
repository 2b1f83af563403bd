"""Streaming jobs that ingest, route, count and monitor attribute changes.

A change can be redelivered arbitrarily late, so jobs that are sensitive to duplicates use
stateful deduplication without a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions.conditions import any_null, first_matching_label, null_checks
from formgrid.functions.slots import DEFAULT_SCHEDULE, Schedule
from formgrid.functions.text import null_to_empty
from formgrid.keys import CHANGE_KEY, CODE_KEY, COLUMN_KEY, OWNER_ORDER, VARIABLE_KEY
from formgrid.operators.catalog import distinct_variables, number_catalog, join_catalog
from formgrid.operators.cells import latest_per_key
from formgrid.operators.changes import slotted_changes
from formgrid.operators.facts import reported_records, used_variables
from formgrid.operators.layout import owner_rows
from formgrid.operators.skew import lookup_join
from formgrid.session import run_concurrently
from formgrid.sources.tables import Tables
from formgrid.storage.scratch import cached
from formgrid.storage.tables import BatchTable, UpsertTable
from formgrid.streaming.job import StreamJob


class ChangeIngest(StreamJob):
    """Deduplicates changes, partitions valid ones by source and local date, quarantines others."""

    REQUIRED = ["code", "group_name", "variable", "changed_at"]

    def __init__(
        self, spark: SparkSession, job_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
    ):
        super().__init__(spark, job_dir)
        self.schedule = schedule
        self.accepted = BatchTable(
            spark, f"{job_dir}/accepted", ["source", "local_date"]
        )
        self.quarantine = BatchTable(spark, f"{job_dir}/quarantine")

    def prepare(self, attribute_changes: DataFrame) -> DataFrame:
        return attribute_changes.dropDuplicates(CHANGE_KEY).select(
            *CHANGE_KEY,
            *attribute_changes.drop(*CHANGE_KEY).columns,
            self.schedule.local_time("changed_at").cast("date").alias("local_date"),
            first_matching_label(null_checks(self.REQUIRED)).alias("null_field"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.isnull("null_field")
        # Range partitioning limits files per partition but still splits a skewed source and date.
        accepted = batch_df.filter(is_valid).repartitionByRange(
            "source", "local_date", "seq"
        )
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(accepted, batch_id),
            lambda: self.quarantine.append(batch_df.filter(~is_valid), batch_id),
        )

    def read(self) -> DataFrame:
        # An empty partition value is read back as null. Source labels are never null, so undo that.
        accepted = self.accepted.read().withColumn("source", null_to_empty("source"))
        return accepted.unionByName(self.quarantine.read())


class ChangeRouter(StreamJob):
    """Maps each change to its report row and column, and writes unmatched changes separately.

    Stored rows are filtered to the batch's codes before the join to avoid shuffling the rest.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.owners = BatchTable(spark, f"{job_dir}/owners", index=CODE_KEY)
        self.catalog = BatchTable(spark, f"{job_dir}/catalog")
        self.routed = BatchTable(spark, f"{job_dir}/routed")
        self.unplaced = BatchTable(spark, f"{job_dir}/unplaced")

    def load(self, tables: Tables) -> None:
        """Initialize the row and column lookup tables if they do not exist yet.

        They are never updated, so a replayed batch is routed the same way as the original.
        """
        if not self.catalog.exists():
            self.owners.replace(owner_rows(reported_records(tables)))
            self.catalog.replace(number_catalog(used_variables(tables)))

    def prepare(self, attribute_changes: DataFrame) -> DataFrame:
        return attribute_changes.select(
            *CHANGE_KEY, "code", "variable", "value"
        ).dropDuplicates(CHANGE_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        unmatched_reason = first_matching_label(
            {
                "unknown_code": F.isnull("country"),
                "unknown_variable": F.isnull("header"),
            }
        )
        outcome = F.coalesce(unmatched_reason, F.lit("routed")).alias("outcome")
        is_routed = F.col("outcome") == "routed"
        with_owners = lookup_join(
            batch_df, self.owners.find(batch_df), CODE_KEY, "left"
        )
        joined = join_catalog(with_owners, self.catalog.read(), how="left")
        joined = joined.select(
            *CHANGE_KEY, "code", *OWNER_ORDER, "header", "value", outcome
        )
        with cached(joined):
            self.routed.append(joined.filter(is_routed), batch_id)
            self.unplaced.append(joined.filter(~is_routed), batch_id)

    def read(self) -> DataFrame:
        return self.routed.read().unionByName(self.unplaced.read())


class NewVariableAlerts(StreamJob):
    """Emits one alert for each new attribute that will shift a report's columns.

    The alert table is the only state. Each batch is pre-aggregated to handle skew when most
    changes refer to the same variable, which a streaming ``dropDuplicates`` would not do.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.known = BatchTable(spark, f"{job_dir}/known")
        self.alerts = BatchTable(spark, f"{job_dir}/alerts")

    def load(self, tables: Tables) -> None:
        """Initialize the table of known report columns if it does not exist yet."""
        if not self.known.exists():
            self.known.replace(distinct_variables(used_variables(tables)))

    def prepare(self, attribute_changes: DataFrame) -> DataFrame:
        return attribute_changes.filter(~any_null(COLUMN_KEY)).select(
            *COLUMN_KEY, "seq"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        known = self.known.read()
        seen = batch_df.groupBy(*COLUMN_KEY).agg(F.min("seq").alias("example_seq"))
        new = seen.join(known, COLUMN_KEY, "left_anti")
        if self.alerts.exists():
            new = new.join(self.alerts.read(), COLUMN_KEY, "left_anti")
        known_vars = (
            known.select(*VARIABLE_KEY)
            .distinct()
            .withColumn("kind", F.lit("new_group"))
        )
        alerts = new.join(known_vars, VARIABLE_KEY, "left").fillna(
            {"kind": "new_variable"}
        )
        self.alerts.append(alerts.select(*COLUMN_KEY, "kind", "example_seq"), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


class SlotActivity(StreamJob):
    """Counts changes, distinct codes, blank values and late arrivals per slot and source.

    Distinct counts are not additive across batches, so each batch appends its per-code counts to
    a ledger table, from which the batch's slot range is re-aggregated.
    """

    KEY = ["slot", "source"]
    COUNTS = ["n_changes", "n_codes", "n_blank", "n_late"]

    def __init__(
        self, spark: SparkSession, job_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
    ):
        super().__init__(spark, job_dir)
        self.schedule = schedule
        self.ledger = BatchTable(spark, f"{job_dir}/ledger")
        # Counts never decrease, so the row with the highest counts is the latest.
        self.counts = UpsertTable(
            spark,
            f"{job_dir}/counts",
            self.KEY,
            lambda df: latest_per_key(df, self.KEY, self.COUNTS),
        )

    def prepare(self, attribute_changes: DataFrame) -> DataFrame:
        arrival_time = self.schedule.local_time("arrived_at")
        is_late = (arrival_time > self.schedule.slot_time("slot_no")).alias("late")
        is_blank = (F.col("value") == "").alias("blank")
        changes = slotted_changes(attribute_changes, self.schedule)
        return changes.select(
            *CHANGE_KEY, "slot_no", "code", is_late, is_blank
        ).dropDuplicates(CHANGE_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        code_counts = batch_df.groupBy("slot_no", *CODE_KEY).agg(
            F.count("*").alias("n_changes"),
            F.count_if("blank").alias("n_blank"),
            F.count_if("late").alias("n_late"),
        )
        self.ledger.append(code_counts, batch_id)

        min_slot, max_slot = batch_df.agg(F.min("slot_no"), F.max("slot_no")).first()
        affected = self.ledger.read().filter(
            F.col("slot_no").between(min_slot, max_slot)
        )
        sums = (F.sum(name).alias(name) for name in ("n_changes", "n_blank", "n_late"))
        grouped = affected.groupBy(
            self.schedule.slot_time("slot_no").alias("slot"), "source"
        )
        self.counts.upsert(
            grouped.agg(F.count_distinct("code").alias("n_codes"), *sums), batch_id
        )

    def read(self) -> DataFrame:
        return self.counts.read()
