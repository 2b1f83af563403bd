"""File operations on any Hadoop-compatible file system, and all-or-nothing publishing.

Existing data is never deleted. Output is written to a staging directory and renamed into place;
the previous output moves to a sibling ``_superseded`` directory until its owner expires it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SUPERSEDED = "_superseded"
_SOURCE_PREFIX = "source="


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_parquet_column_names(df: DataFrame) -> list[list[str]]:
    """Read column names from a table's first and last Parquet footers without a Spark job."""
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    uri = getattr(spark._jvm, "java.net.URI")
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def read_column_names(path: str) -> list[str]:
        footer = reader.readFooter(hadoop_conf, _locate(spark, uri(path))[1])
        schema = footer.getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]

    return (
        [read_column_names(path) for path in {paths[0], paths[-1]}]
        if len(paths)
        else []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so it resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def source_partition_path(parent: str, source: str) -> str:
    """Return a source's partition path, URL-encoding the label so that any label is valid."""
    return f"{parent}/{_SOURCE_PREFIX}{quote(source, safe='')}"


def parse_source_label(name: str) -> str:
    """Decode the source label from a :func:`source_partition_path` directory name."""
    return unquote(name.removeprefix(_SOURCE_PREFIX))


def list_sources(spark: SparkSession, parent: str) -> list[str]:
    """List the source labels that have a :func:`source_partition_path` under ``parent``."""
    names = [
        name for name in list_names(spark, parent) if name.startswith(_SOURCE_PREFIX)
    ]
    return [parse_source_label(name) for name in names]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    with temporary(spark, posixpath.dirname(path)) as staging_path:
        fs, hadoop_path = _locate(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        _rename(spark, staging_path, path)


def move(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move a :func:`temporary` directory to ``path``. Raise ``FileExistsError`` if that exists."""
    _rename(spark, staging_path, path)


@contextmanager
def temporary(
    spark: SparkSession, parent: str, prefix: str = "_draft"
) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
    path = posixpath.join(parent, f"{prefix}-{uuid4().hex}")
    try:
        yield path
    finally:
        fs, hadoop_path = _locate(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``target`` on success and is discarded on failure."""
    parent, name = posixpath.split(qualify_path(spark, target))
    with temporary(spark, parent) as staging_path:
        make_folder(spark, staging_path)
        yield staging_path
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
        backup_path = f"{parent}/{SUPERSEDED}/{name}/{timestamp}"
        try:
            if exists(spark, target):
                _rename(spark, target, backup_path)
            _rename(spark, staging_path, target)
        except BaseException:
            if exists(spark, backup_path) and not exists(spark, target):
                _rename(spark, backup_path, target)
            raise


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return read_with_matching_schema(df, path)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`write_table`, but replace any existing table at the path."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.mode("append").partitionBy(*partition_by).parquet(staging_path)
    return read_with_matching_schema(df, path)


def read_with_matching_schema(df: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table using the schema and column order of ``df``."""
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_columns)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, dst_path = _locate(spark, dst)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path):
        raise FileExistsError(dst)
    if not fs.rename(_locate(spark, src)[1], dst_path):
        raise OSError(f"could not rename {src} to {dst}")
