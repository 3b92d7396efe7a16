"""Load Parquet shards whose column types disagree as one table.

Extracts of the same records drift: a year stored as a number in one file
and as text in another, a struct that lost a field. Spark cannot read such
files in one scan (neither schema merging nor a forced schema works), so
the loader

1. lists the files under the location(s);
2. reads the footers in Spark tasks and groups the files by schema there;
   files on storage that only Spark's own readers open are left to these;
3. scans each group once and turns it into a common form — by default
   all text (lists joined with ``,``, structs as JSON, everything else
   cast), or through the caller's per-shard transform;
4. stacks the groups by column name, keeping every row.

A file that vanished between listing and reading is skipped; a corrupt
file fails the load; a location without files is an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.functions.encode import stringify_table
from citegraph.sources.files import list_files, path_exists

#: Footers that one task reads, and that Spark's reader opens at the same time.
FOOTERS_A_TASK, FOOTERS_AT_ONCE = 64, 32


class ShardError(RuntimeError):
    """Raised when shards cannot be loaded (no files, or a corrupt file)."""


def _schema_of(spark: SparkSession, path: str) -> str | None:
    """The file's schema as text, null if the file is gone."""
    try:
        return spark.read.parquet(path).schema.json()
    except Exception as exc:
        if not path_exists(spark, path):
            return None
        raise ShardError(f"cannot read Parquet footer of {path}: {exc}") from exc


def footer_schema(path: str) -> str | None:
    """The schema in a file's footer as text, null if this process cannot read it."""
    scheme, _, rest = path.partition(":")
    try:
        if scheme == "file" or path.startswith("/"):
            system, name = pafs.LocalFileSystem(), "/" + (rest or path).lstrip("/")
        else:
            system, name = pafs.FileSystem.from_uri(path.replace("s3a:", "s3:", 1))
        schema = pq.read_schema(name, filesystem=system)
    except (OSError, ValueError, ImportError, pa.ArrowException):
        return None
    # Writers may note types that the columns alone do not tell.
    noted = (schema.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata", b"")
    return f"{schema.to_string(show_field_metadata=False, show_schema_metadata=False)}\n{noted.decode()}"


def group_by_schema(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """Map each distinct file schema to its files; vanished files are dropped.

    Tasks read the footers, and each distinct schema returns once, with its
    files. What they cannot read goes through Spark's reader, which tells
    vanished files from corrupt ones.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(schema=[footer_schema(p) for p in batch["path"]])

    tasks = -(-len(files) // FOOTERS_A_TASK)
    paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(tasks)
    found = paths.mapInPandas(read, "path string, schema string").groupBy("schema").agg(F.sort_array(F.collect_list("path")))
    groups = {schema: list(own) for schema, own in found.collect()}
    unread = groups.pop(None, [])
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        schemas = list(pool.map(lambda path: _schema_of(spark, path), unread))
    for path, schema in zip(unread, schemas):
        if schema is not None:
            groups.setdefault(schema, []).append(path)
    return groups


def load_shards(
    spark: SparkSession,
    location: str | list[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    per_file: bool = False,
) -> DataFrame:
    """One table from every Parquet file under ``location``.

    ``location`` is a file, folder or glob, or a list of them (already
    listed files are accepted as they are). ``transform`` is applied to
    each group of same-schema shards in place of the default conversion
    to text. That is exact for transforms that treat rows independently
    (filters, projections); with ``per_file=True`` each file is scanned and
    transformed on its own, which is exact for any transform, such as one
    that deduplicates within a shard, at the cost of one scan per file.
    """
    locations = [location] if isinstance(location, str) else list(location)
    files: list[str] = []
    for loc in locations:
        found = list_files(spark, loc)
        if found:
            files.extend(found)
        elif not any(ch in loc for ch in "*?[") and not path_exists(spark, loc):
            # A file listed by the caller that is gone now: the footer pass
            # records it as vanished and it is skipped.
            files.append(loc)
    files = sorted(set(files))
    if not files:
        raise ShardError(f"no Parquet file under {location!r}")
    groups = group_by_schema(spark, files)
    if not groups:
        raise ShardError(f"every file under {location!r} vanished before it could be read")
    convert = transform or stringify_table
    reader = spark.read.option("ignoreMissingFiles", "true")
    if per_file:
        frames = [convert(reader.parquet(p)) for _, paths in sorted(groups.items()) for p in paths]
    else:
        frames = [convert(reader.parquet(*paths)) for _, paths in sorted(groups.items())]
    return reduce(lambda a, b: a.unionByName(b), frames)
