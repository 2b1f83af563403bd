"""Jobs that quarantine invalid facts and orphan rows, and archive superseded attribute rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.functions.conditions import any_null
from formgrid.keys import RECORD
from formgrid.operators.facts import checked_facts, is_active
from formgrid.operators.sizing import bounded_tasks
from formgrid.operators.skew import mark_greatest
from formgrid.operators.validation import (
    FOREIGN_KEYS,
    dangling_ids,
    orphans,
    quarantined_facts,
    raise_on_null_fields,
    flag_null_fields,
    valid_facts,
)
from formgrid.session import map_concurrently
from formgrid.sources.tables import Tables
from formgrid.storage import files

_FIELD_KEY = [*RECORD, "group_name", "name"]


def validate_facts(
    tables: Tables, output_dir: str, strict: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Validate and publish the report facts, and return the valid and quarantined rows.

    In strict mode, fail before publishing with an error naming the first null required field.
    """
    flagged = flag_null_fields(checked_facts(tables))
    if strict:
        raise_on_null_fields(flagged)
    published = files.publish_table(flagged, output_dir, ["outcome"])
    return valid_facts(published), quarantined_facts(published)


def quarantine_orphans(tables: Tables, output_dir: str) -> DataFrame:
    """Publish each table's rows with unmatched foreign keys, and return counts by problem.

    Dangling ids are computed from the distinct keys. As long as there are few of them, the orphan
    rows are then selected without shuffling any table.
    """
    spark = tables.spark
    with files.publishing(spark, output_dir) as staging_dir:
        ids = files.write_table(dangling_ids(tables), f"{staging_dir}/ids")
        map_concurrently(
            spark,
            lambda name: orphans(tables, ids, name).write.parquet(
                f"{staging_dir}/{name}"
            ),
            FOREIGN_KEYS,
        )
    by_problem = files.read_with_matching_schema(ids, f"{output_dir}/ids").groupBy(
        "source", "table_name", "problem"
    )
    return by_problem.agg(F.sum("n_rows").alias("n_rows"), F.count("id").alias("n_ids"))


def compact_attributes(
    attributes: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the attribute table to the latest active row per field and archive the rest.

    Both sets of rows are published and returned. Their union equals the input, which is not
    modified, and the deduplicated rows alone produce the same reports.
    """
    is_candidate = is_active() & ~any_null(_FIELD_KEY)
    outcome = F.when(F.col("is_greatest"), "kept").otherwise("archive").alias("outcome")
    with bounded_tasks(attributes):
        ranked = mark_greatest(
            attributes.filter(is_candidate), _FIELD_KEY, ["seq", "value"]
        )
        rows = ranked.unionByName(
            attributes.filter(~is_candidate), allowMissingColumns=True
        )
        published = files.publish_table(
            rows.select(*attributes.columns, outcome), output_dir, ["outcome"]
        )
    is_kept = F.col("outcome") == "kept"
    return published.filter(is_kept).drop("outcome"), published.filter(~is_kept).drop(
        "outcome"
    )
