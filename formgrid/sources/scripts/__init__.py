"""Stored, editable Spark SQL scripts over the base tables, run per source with named parameters."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from itertools import product
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from formgrid.errors import ScriptError
from formgrid.operators.sizing import bounded_tasks
from formgrid.session import map_concurrently
from formgrid.sources.tables import Tables
from formgrid.storage import files

DEFAULT_SCRIPTS_URI = f"file:{Path(__file__).resolve().parent}"


def load_scripts(
    spark: SparkSession, scripts_dir: str = DEFAULT_SCRIPTS_URI
) -> dict[str, str]:
    """Read every ``.sql`` file in the directory, keyed by file name without the extension."""
    names = [
        name for name in files.list_names(spark, scripts_dir) if name.endswith(".sql")
    ]
    if not names:
        raise ScriptError(f"there is no .sql file in {scripts_dir}")
    return {
        n.removesuffix(".sql"): files.read_text(spark, f"{scripts_dir}/{n}")
        for n in names
    }


def plan_script(
    tables: Tables, name: str, sql: str, arguments: Mapping[str, Any]
) -> DataFrame:
    """Build the DataFrame for a SQL script.

    Arguments are bound to ``:name`` parameters as values, which prevents SQL injection. Unused
    arguments are ignored; an unbound parameter raises ``ScriptError``.
    """
    tables_by_name = tables.by_name()
    # Expose the tables as CTEs to avoid overwriting the session's existing views.
    ctes = ", ".join(
        f"{table} AS (SELECT * FROM {{{table}}})" for table in tables_by_name
    )
    body = sql.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    query = f"WITH {ctes} SELECT * FROM ({body}\n)"
    try:
        return tables.spark.sql(query, args=dict(arguments), **tables_by_name)
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            param_name = error.getMessageParameters()["name"]
            raise ScriptError(
                f"script {name!r} needs the argument {param_name!r}"
            ) from error
        raise ScriptError(
            f"script {name!r} is not a valid query: {error.getMessage()}"
        ) from error
