from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from formgrid import cli
from formgrid.errors import FormgridError


def test_strict_failure_prints_error_and_exits_nonzero(
    spark, awkward_dir, tmp_path, capsys
):
    path_args = ["--tables", awkward_dir, "--output", str(tmp_path)]
    assert cli.main(["day", *path_args, "--day", "2022-10-21", "--strict"]) == 1
    assert "formgrid: null " in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_query_command_writes_parquet_and_rejects_unknown_queries(
    spark, example_dir, tmp_path
):
    path_args = ["--tables", example_dir, "--output", f"{tmp_path}/dropped"]
    assert cli.main(["query", "audits.dropped_records", *path_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/dropped").count() == 5
    with pytest.raises(SystemExit):
        cli.main(["query", "audits.nothing", *path_args])


def test_database_secrets_are_read_from_environment(tmp_path, monkeypatch):
    # The JDBC URL and password are dummy values.
    source_config = {
        "label": "A",
        "url": "jdbc:x://db.test",
        "options_from_env": {"password": "A_SECRET"},
    }
    (tmp_path / "sources.json").write_text(json.dumps([source_config]))
    with pytest.raises(FormgridError, match="A_SECRET"):
        cli.load_databases(f"{tmp_path}/sources.json")
    monkeypatch.setenv("A_SECRET", "made-up")
    assert cli.load_databases(f"{tmp_path}/sources.json")[0].options == {
        "password": "made-up"
    }
