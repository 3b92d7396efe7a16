"""Parquet scans and sinks of the ranking job.

Inputs are Parquet files or folders, given as paths or glob patterns on
any Hadoop-compatible file system. Spark prunes columns and pushes the
type filter into the scan. Outputs are Parquet folders.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from citegraph.sources.files import list_files


def scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One table from every Parquet file matching ``path`` (a glob, folder or list)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def first_shard(spark: SparkSession, path: str) -> str:
    """The first file, in name order, matching ``path`` — the smoke-run input."""
    files = list_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no Parquet file under {path!r}")
    return files[0]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def save_prepared(edges: DataFrame, publications: DataFrame, edge_path: str | None, info_path: str | None) -> None:
    """Save the prepared edges and publications; a ``None`` path skips that table."""
    if edge_path is not None:
        edges.write.mode("overwrite").parquet(edge_path)
    if info_path is not None:
        publications.write.mode("overwrite").parquet(info_path)


def resume_prepared(spark: SparkSession, edge_path: str, info_path: str) -> tuple[DataFrame, DataFrame]:
    """Read back tables written by :func:`save_prepared`."""
    return spark.read.parquet(edge_path), spark.read.parquet(info_path)


def run_folder(base: str, test: bool = False, now: datetime.datetime | None = None) -> str:
    """``<base>/<UTC YYYYMMDD_HHMMSS>`` plus ``/test`` for smoke runs."""
    stamp = (now or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y%m%d_%H%M%S")
    folder = f"{base.rstrip('/')}/{stamp}"
    return f"{folder}/test" if test else folder


def write_results(folder: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write each table as a Parquet folder ``<folder>/<name>.parquet``."""
    written = {}
    for name, df in tables.items():
        path = f"{folder}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        written[name] = path
    return written
