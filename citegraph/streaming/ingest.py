"""Structured Streaming versions of the ingestion steps.

Citation rows and publication records arrive as new Parquet files. These
jobs process them as they land instead of in one batch:

* :func:`prune_citations_stream` — prune arriving citation rows against the
  prepared articles (a static table) and append the edges;
* :func:`vertex_degrees_stream` — keep in/out degrees of every vertex up
  to date as edges appear;
* :func:`citation_load_counts_stream` — rows and unusable references per
  UTC load day, late rows included;
* :func:`validate_publications_stream` — quarantine records with
  row-local problems, pass the others on.

Progress lives in each job's checkpoint folder, so a stopped job resumes
where it left off without losing or repeating rows: file sinks are
exactly-once, and ``foreachBatch`` writers replace the output of a
re-run batch instead of appending it twice. Aggregating jobs keep their
running totals in Spark's state store and write each micro-batch's
updated rows; readers take the newest row per key. No watermark is set:
late rows must still count, and the state (one row per vertex or per
day) stays bounded by the data's keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citegraph.config import Columns
from citegraph.functions.ids import numeric_id_strict
from citegraph.operators.prepare import date_copies, match_copies
from citegraph.operators.quality import row_issues
from citegraph.session import cut_lineage
from citegraph.sources.files import list_files


@dataclass(frozen=True)
class StreamSource:
    """A folder whose Parquet files form a stream, optionally filtered by name."""

    folder: str
    pattern: str | None = None

    @classmethod
    def for_table(cls, spark: SparkSession, path: str) -> "StreamSource":
        """Stream over ``path``: a folder of files, or one file in a shared folder."""
        files = list_files(spark, path)
        if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
            folder, name = path.rstrip("/").rsplit("/", 1)
            return cls(folder, name)
        return cls(path, None)

    def read(self, spark: SparkSession, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
        if self.pattern:
            reader = reader.option("pathGlobFilter", self.pattern)
        return reader.parquet(self.folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_edges(citations: DataFrame, articles: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Edge rows ``source, target`` for a (streaming) citation table.

    Each citation row is joined with the static, compacted article dates
    exactly as in batch preparation; a non-integer id fails the stream. The
    articles are read and compacted once, when the stream starts.
    """
    edges = match_copies(citations, cut_lineage(date_copies(articles, columns.pub_id)), columns)
    return edges.select(
        numeric_id_strict(F.col(columns.citing), columns.citing).alias("source"),
        numeric_id_strict(F.col(columns.cited), columns.cited).alias("target"),
    )


def prune_citations_stream(
    spark: SparkSession,
    source: StreamSource,
    schema: StructType,
    articles: DataFrame,
    output: str,
    checkpoint: str,
    columns: Columns = Columns(),
    available_now: bool = True,
) -> StreamingQuery:
    """Append the edges of arriving citation rows to the Parquet table ``output``."""
    edges = stream_edges(source.read(spark, schema), articles, columns)
    writer = edges.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def _upsert_batches(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output}/batch={batch_id:012d}"
        )

    return write


def latest_rows(spark: SparkSession, output: str, key: str, values: list[str]) -> DataFrame:
    """Newest row per key of a table written by an upserting stream."""
    rows = spark.read.parquet(output)
    best = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("v"))
    return best.select(key, *[F.col(f"v.{c}").alias(c) for c in values])


def vertex_degrees_stream(
    spark: SparkSession,
    source: StreamSource,
    schema: StructType,
    articles: DataFrame,
    output: str,
    checkpoint: str,
    columns: Columns = Columns(),
    available_now: bool = True,
) -> StreamingQuery:
    """Running ``in_degree``/``out_degree`` per vertex of the streamed edges."""
    edges = stream_edges(source.read(spark, schema), articles, columns)
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("source").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("target").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    )
    degrees = ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"), F.sum("e.o").cast("bigint").alias("out_degree")
    )
    writer = (
        degrees.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batches(output))
    )
    return _run(writer, available_now)


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def citation_load_counts_stream(
    spark: SparkSession,
    source: StreamSource,
    schema: StructType,
    output: str,
    checkpoint: str,
    columns: Columns = Columns(),
    loaded_col: str = "loaded_at",
    available_now: bool = True,
) -> StreamingQuery:
    """Rows, null references and blank references per UTC load day."""
    rows = source.read(spark, schema)
    cited = F.col(columns.cited)
    counts = rows.groupBy(utc_day(F.col(loaded_col)).alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(columns.citing).isNull() | cited.isNull(), 1)).alias("null_refs"),
        F.count(F.when((cited == "") | (cited != F.regexp_replace(cited, r"^\s+|\s+$", "")), 1)).alias("blank_refs"),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batches(output))
    )
    return _run(writer, available_now)


def validate_publications_stream(
    spark: SparkSession,
    source: StreamSource,
    schema: StructType,
    quarantine: str,
    passed: str,
    checkpoint: str,
    columns: Columns = Columns(),
    type_value: str = "article",
    seed: int = 42,
    available_now: bool = True,
) -> StreamingQuery:
    """Write rows with row-local issues to ``quarantine`` and the rest to ``passed``."""
    rows = source.read(spark, schema)
    flagged = rows.withColumn(
        "issues", row_issues(columns.pub_id, columns.pub_date, columns.pub_type, type_value, seed)
    )
    plain = rows.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.size("issues") > 0).select(
                columns.pub_id, columns.pub_date, columns.pub_type, "issues"
            ).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id:012d}")
            batch.where(F.size("issues") == 0).select(*plain).write.mode("overwrite").parquet(
                f"{passed}/batch={batch_id:012d}"
            )
        finally:
            batch.unpersist()

    writer = flagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)
