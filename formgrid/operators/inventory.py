"""Inventory used to plan a report, built in one scan of the attributes without reading values."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.functions.conditions import any_null
from formgrid.keys import COLUMN_KEY, RECORD
from formgrid.operators.bounded import local_frame
from formgrid.operators.facts import (
    BLOCK_KEY,
    REQUIRED,
    REQUIRED_ATTRIBUTE_FIELDS,
    REQUIRED_RECORD_FIELDS,
    active_attributes,
    eligible_records,
    facts_in_pieces,
    record_bit,
    record_bitmaps,
    variables_for_records,
    with_block,
)
from formgrid.operators.skew import lookup_join
from formgrid.session import run_concurrently
from formgrid.sources.tables import Tables
from formgrid.storage import files

# Dictionary-encode only the most frequent columns, so the broadcast is bounded at any table size.
MAX_NUMBERED_COLUMNS = 16_384


@dataclass(frozen=True)
class Inventory:
    """Eligible records and their column usage, used to derive report columns, rows and hot keys."""

    records: DataFrame
    uses: DataFrame
    attributes: DataFrame

    @classmethod
    def take(cls, tables: Tables, output_dir: str) -> Inventory:
        """Scan the tables once and write the inventory to a new directory."""
        attributes = active_attributes(tables.attributes)
        records = eligible_records(tables).drop("identifier")
        usage = record_bitmaps(attributes, COLUMN_KEY)
        materialized = run_concurrently(
            tables.spark,
            lambda: files.write_table(records, f"{output_dir}/records"),
            lambda: files.write_table(usage, f"{output_dir}/uses"),
        )
        return cls(*materialized, attributes)

    def where_records(self, condition: Column) -> Inventory:
        """Return the inventory filtered to records that match ``condition``."""
        return replace(self, records=self.records.filter(condition))

    def records_of(self, pieces: DataFrame) -> Inventory:
        """Return the inventory filtered to records that appear in ``pieces``."""
        join_keys = [*RECORD, "code"]
        return replace(
            self,
            records=self.records.join(
                pieces.select(*join_keys), join_keys, "left_semi"
            ),
        )

    def variables(self) -> DataFrame:
        """Return the sources, groups and variables of :meth:`report_facts`, with duplicates."""
        return variables_for_records(self._complete_records(), self._named_uses())

    def reported_records(self) -> DataFrame:
        """Return the records that contribute to :meth:`report_facts`."""
        bitmaps = (
            self._named_uses()
            .groupBy(*BLOCK_KEY)
            .agg(F.bit_or("members").alias("members"))
        )
        records = with_block(self._complete_records()).join(bitmaps, BLOCK_KEY)
        return records.filter(record_bit().bitwiseAND(F.col("members")) != 0).select(
            *self.records.columns
        )

    def checked_facts(self) -> DataFrame:
        """Join the active attributes to the records. This is the second and last attribute scan."""
        join_keys = [*BLOCK_KEY, "record_id"]
        key_counts = self.uses.select(*BLOCK_KEY, "count")
        join_inputs = with_block(self.attributes), with_block(self.records)
        return lookup_join(*join_inputs, join_keys, census=key_counts).drop("block")

    def facts_in_pieces(self) -> DataFrame:
        """Return the checked facts with ``piece`` and ``is_whole``, for partition-local grouping.

        Each group and variable pair is dictionary-encoded as one integer for the shuffle. Rare or
        null names are not in the dictionary and are shuffled unencoded.
        """
        dictionary = self._numbered_columns()
        name_cols = REQUIRED_ATTRIBUTE_FIELDS
        encoded = (
            self.attributes.join(F.broadcast(dictionary), COLUMN_KEY, "left")
            .select(*self.attributes.columns, "name_no")
            .withColumns(
                {name: F.when(F.isnull("name_no"), F.col(name)) for name in name_cols}
            )
        )
        join_inputs = with_block(self.records), with_block(encoded)
        facts = facts_in_pieces(
            *join_inputs, census=self.uses.select(*BLOCK_KEY, "count")
        )
        name_lookup = dictionary.select(
            "name_no", F.struct(*name_cols).alias("spelled")
        )
        return (
            facts.join(F.broadcast(name_lookup), "name_no", "left")
            .withColumns(
                {name: F.coalesce(name, f"spelled.{name}") for name in name_cols}
            )
            .drop("name_no", "spelled")
        )

    def report_facts(self) -> DataFrame:
        """Return the checked facts that have no null required field."""
        return self.checked_facts().filter(~any_null(REQUIRED))

    def _numbered_columns(self) -> DataFrame:
        counts = (
            self._named_uses().groupBy(*COLUMN_KEY).agg(F.sum("count").alias("count"))
        )
        top_cols = (
            counts.orderBy(F.desc("count"))
            .select(*COLUMN_KEY)
            .take(MAX_NUMBERED_COLUMNS)
        )
        rows = ((idx, *column) for idx, column in enumerate(top_cols))
        schema = "name_no int, source string, group_name string, variable string"
        return local_frame(self.uses.sparkSession, rows, schema)

    def _complete_records(self) -> DataFrame:
        return self.records.filter(~any_null(REQUIRED_RECORD_FIELDS))

    def _named_uses(self) -> DataFrame:
        return self.uses.filter(~any_null(REQUIRED_ATTRIBUTE_FIELDS))
