from __future__ import annotations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from formgrid.errors import FormgridError
from formgrid.operators.changes import split_into_time_batches
from formgrid.plans.wide_reports import publish_wide_reports
from formgrid.queries.history import CELL_STORE_MERGE_SQL, RECORD_UPSERT_SQL
from formgrid.session import map_concurrently
from formgrid.sources.tables import read_table
from formgrid.storage import files
from formgrid.storage.scratch import get_scratch_root, stage, stage_result, staged
from tests.support import to_multiset


def make_mock_session(master: str, checkpoint_dir: str | None):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_uses_shared_checkpoint_dir_on_cluster():
    assert (
        get_scratch_root(make_mock_session("yarn", "hdfs://shared/work/"))
        == "hdfs://shared/work"
    )
    with pytest.raises(FormgridError, match="spark.checkpoint.dir"):
        get_scratch_root(make_mock_session("yarn", None))


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark.range(3), "numbers") as staged_df:
        staged_files = staged_df.inputFiles()
        assert staged_df.count() == 3
    assert not any(files.exists(spark, path) for path in staged_files)


def test_publish_archives_previous_version_and_changes_nothing_on_failure(
    spark, tmp_path
):
    path = f"{tmp_path}/table"
    files.publish_table(spark.range(1), path)
    files.publish_table(spark.range(2), path)
    with pytest.raises(Exception, match="broken"):
        files.publish_table(
            spark.range(3).filter(F.raise_error("broken").isNull()), path
        )
    assert spark.read.parquet(path).count() == 2
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "_superseded",
        "table",
    ]
    (superseded_dir,) = (tmp_path / "_superseded/table").iterdir()
    assert spark.read.parquet(str(superseded_dir)).count() == 1


def test_stage_result_keeps_output_and_deletes_intermediate_tables(spark):
    def build_union():
        first_df, second_df = map_concurrently(
            spark, lambda n: stage(spark.range(n), "part"), [2, 3]
        )
        return first_df.union(second_df)

    existing_entries = files.list_names(spark, get_scratch_root(spark))
    assert stage_result(spark, build_union, "whole").count() == 5
    (new_entry,) = set(files.list_names(spark, get_scratch_root(spark))).difference(
        existing_entries
    )
    assert new_entry.startswith("whole")


def test_time_batches_cover_entire_change_log(spark, awkward_dir):
    changes_df = read_table(spark, awkward_dir, "attribute_changes")
    first, second, third = (
        to_multiset(batch_df)
        for batch_df in split_into_time_batches(changes_df, "arrived_at", 3)
    )
    assert first + second + third == to_multiset(changes_df)
    assert max(row[-1] for row in first) < min(row[-1] for row in second) and third
