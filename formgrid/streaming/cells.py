"""Streaming jobs that incrementally update report cells and wide tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.keys import CELL_KEY, CODE_KEY, COLUMN_KEY
from formgrid.operators.bounded import collect_bounded
from formgrid.operators.catalog import discover_catalog, distinct_variables
from formgrid.operators.cells import last_values
from formgrid.operators.changes import cell_changes
from formgrid.plans.wide_reports import code_table_cells, publish_code_tables
from formgrid.session import map_concurrently
from formgrid.sources.tables import MAX_SOURCES
from formgrid.storage import files
from formgrid.storage.tables import Commit, Commits, UpsertTable
from formgrid.streaming.job import StreamJob


class LatestCells(StreamJob):
    """Maintains the latest value per cell. A late change applies only if it has the highest seq.

    Cells never expire, so a streaming aggregation would duplicate the whole table in the state
    store. Upserting with the table's merge function gives the same result without that state.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.cells = UpsertTable(spark, f"{job_dir}/cells", CELL_KEY, last_values)

    def prepare(self, attribute_changes: DataFrame) -> DataFrame:
        return cell_changes(attribute_changes).select(*CELL_KEY, "seq", "value")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cells.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.cells.read().select(*CELL_KEY, "value", "seq")


class WideReports(StreamJob):
    """Republishes a source's wide table, with renumbered columns, whenever the source changes.

    A stream's schema is fixed, so cells are stored in long format and pivoted per micro-batch.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.cells = UpsertTable(spark, f"{job_dir}/cells", CELL_KEY, last_values)
        self.variables = UpsertTable(
            spark, f"{job_dir}/variables", COLUMN_KEY, distinct_variables
        )
        self.published = Commits(spark, f"{job_dir}/wide")

    def prepare(self, attribute_changes: DataFrame) -> DataFrame:
        with_group = cell_changes(attribute_changes).filter(F.isnotnull("group_name"))
        return with_group.select(*CELL_KEY, "group_name", "seq", "value")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.published.has_batch(batch_id):
            return
        source_rows = collect_bounded(
            batch_df.select("source").distinct(), MAX_SOURCES, "sources"
        )
        targets = [self.cells, self.variables]
        map_concurrently(
            self.spark, lambda table: table.upsert(batch_df, batch_id), targets
        )
        sources = [row.source for row in source_rows]
        source_filter = F.col("source").isin(sources)

        last_commit = self.published.newest()
        part = self.published.new_part()
        catalog = discover_catalog(self.variables.versions().filter(source_filter))
        cells = self.cells.read().filter(source_filter)
        publish_code_tables(cells, catalog, f"{self.published.path}/{part}")
        parts = {
            **self._parts(last_commit),
            **{s: files.source_partition_path(part, s) for s in sources},
        }
        self.published.add(
            Commit(last_commit.version + 1, list(parts.values()), batch_id)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the current wide table for each source."""
        parts = self._parts(self.published.newest())
        return {
            s: self.spark.read.parquet(f"{self.published.path}/{p}")
            for s, p in parts.items()
        }

    def read(self) -> DataFrame:
        cells = code_table_cells(self.spark, self.tables())
        return cells.select(*CODE_KEY, "column_no", "header", "value")

    @staticmethod
    def _parts(commit: Commit) -> dict[str, str]:
        return {
            files.parse_source_label(posixpath.basename(part)): part
            for part in commit.parts
        }
