from __future__ import annotations

import json
import shutil
from dataclasses import replace
from datetime import date

import pytest

from formgrid import cli
from formgrid.sources.scripts import DEFAULT_SCRIPTS_URI
from tests.support import read_workbook


@pytest.fixture
def scripts(tmp_path):
    return shutil.copytree(
        DEFAULT_SCRIPTS_URI.removeprefix("file:"), tmp_path / "scripts"
    )


def test_workbook_uses_custom_scripts_and_date_pattern(
    spark, example_dir, scripts, tmp_path
):
    with (scripts / "layout.sql").open("a") as layout_file:
        layout_file.write("AND r.status = :status")
    (scripts / "catalog.sql").write_text(
        "VALUES (20, 'x', 'age', 'Years'), (7, 'y', 'addr.city', 'Town')"
        " AS picked (column_no, group_name, variable, alias)"
    )
    path_args = [
        "--tables",
        example_dir,
        "--output",
        f"{tmp_path}/out",
        "--scripts",
        str(scripts),
    ]
    option_args = ["--argument", "status=open", "--date-pattern", "dd/MM/yyyy"]
    assert (
        cli.main(["run", *path_args, *option_args, "--run-time", "2024-04-01T12:00"])
        == 0
    )

    assert read_workbook(
        tmp_path / "out/2024-04-01T06-00-00/Reporte A 01-04-2024.xlsx"
    ) == [
        ["Pais", "Code", "CreationDate", "Status", "7_Town", "20_Years"],
        ["North", "R1", "01/01/2024 08:00:00", "open", "", 31],
        ["South", "R2", "03/01/2024 14:00:00", "open", "Lima", ""],
    ]
