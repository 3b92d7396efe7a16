"""Preparation of the citation graph: from raw extracts to a clean edge list.

Steps, in order:

1. keep publications of the configured type (exact match) with id and raw
   date as text, and the citing/cited columns of the citation rows;
2. add ``_min_date``, the earliest date each partial date allows, and
   apply the optional cutoff to it;
3. prune citations: a citation row yields one edge per pair (citing
   record, cited record) of matching article rows whose cited
   ``_min_date`` is strictly earlier than the citing one. Unknown, filtered
   or undated ends, self citations, same-date and forward citations
   vanish; repeated citation rows and repeated article rows multiply;
4. fill partial dates reproducibly and keep rows whose filled date reads
   as a real date;
5. turn ids into 64-bit integers (the job fails on a non-integer id).

Pruning works on ``_min_date`` only, so the random date fill never changes
the graph.

Scale notes. Article records are first compacted to one row per
``(id text, _min_date)`` with the number of copies, so a publication that
arrives in many copies is one small row, not a hot join key; its copies
come back by expanding each kept pair into ``copies x copies`` edge rows.
The two joins, the date filter and the expansion stay inside whole-stage
code generation. The hot *cited* id (a tenth of all citation rows in real
extracts) meets a build side of one row per date, which AQE's skew-join
handling splits across tasks when the join is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.config import Columns, RankConfig
from citegraph.functions.dates import filled_date, min_date, parse_cutoff, parse_filled_date
from citegraph.functions.ids import numeric_id, numeric_id_strict
from citegraph.session import cut_lineage

MIN_DATE = "_min_date"


def select_publications(pubs: DataFrame, columns: Columns = Columns(), type_value: str = "article") -> DataFrame:
    """Rows whose type equals ``type_value`` exactly, with id and date as text."""
    return pubs.where(F.col(columns.pub_type) == F.lit(type_value)).select(
        F.col(columns.pub_id).cast("string").alias(columns.pub_id),
        F.col(columns.pub_date).cast("string").alias(columns.pub_date),
    )


def select_citations(cits: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """The citing and cited columns of the citation rows, unchanged."""
    return cits.select(F.col(columns.citing), F.col(columns.cited))


def add_min_date(info: DataFrame, date_col: str = "publication_date") -> DataFrame:
    """Add ``_min_date``, the earliest date the partial date text allows."""
    return info.withColumn(MIN_DATE, min_date(F.col(date_col)))


def filter_date_cutoff(info: DataFrame, cutoff: str | None, date_col: str = "publication_date") -> DataFrame:
    """Keep rows dated strictly before ``cutoff`` (``YYYY-MM-DD``).

    Tests ``_min_date`` when present, else ``date_col``. No cutoff keeps
    every row; a malformed cutoff raises ``ValueError``.
    """
    if cutoff is None:
        return info
    parse_cutoff(cutoff)
    target = MIN_DATE if MIN_DATE in info.columns else date_col
    return info.where(F.col(target) < F.to_date(F.lit(cutoff)))


def compact_dates(info: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id text: ``n_rows`` article rows and ``dates``, the array
    of distinct non-null ``_min_date`` values with their number of copies."""
    per_date = info.groupBy(id_col, MIN_DATE).agg(F.count(F.lit(1)).alias("n"))
    return per_date.groupBy(id_col).agg(
        F.sum("n").alias("n_rows"),
        F.filter(
            F.collect_list(F.struct(F.col(MIN_DATE).alias("d"), F.col("n").alias("n"))),
            lambda x: x["d"].isNotNull(),
        ).alias("dates"),
    )


def pair_count(citing_dates: Column, cited_dates: Column) -> Column:
    """Number of (citing row, cited row) pairs with cited date < citing date."""
    return F.aggregate(
        citing_dates,
        F.lit(0).cast("bigint"),
        lambda acc, a: acc
        + a["n"]
        * F.aggregate(
            F.filter(cited_dates, lambda b: b["d"] < a["d"]),
            F.lit(0).cast("bigint"),
            lambda s, b: s + b["n"],
        ),
    )


def _side(compact: DataFrame, id_col: str, key: str, prefix: str) -> DataFrame:
    return compact.select(
        F.col(id_col).alias(key),
        F.col("n_rows").alias(f"{prefix}_rows"),
        F.col("dates").alias(f"{prefix}_dates"),
    )


def match_citations(cits: DataFrame, info: DataFrame, columns: Columns = Columns(), how: str = "inner") -> DataFrame:
    """Attach each citation row's article matches on both ends.

    Adds ``citing_rows``/``cited_rows`` (article rows with that exact id
    text), ``citing_dates``/``cited_dates`` and ``edges``, the number of
    edge rows the citation yields. ``how='left'`` keeps every citation row.
    """
    # Without a checkpoint, the aggregation's own partitioning would keep Spark from splitting a hot cited id.
    compact = cut_lineage(compact_dates(info, columns.pub_id))
    matched = cits.join(
        _side(compact, columns.pub_id, columns.citing, "citing"), on=columns.citing, how=how
    ).join(_side(compact, columns.pub_id, columns.cited, "cited"), on=columns.cited, how=how)
    return matched.withColumn(
        "edges",
        F.coalesce(pair_count(F.col("citing_dates"), F.col("cited_dates")), F.lit(0).cast("bigint")),
    )


def date_copies(info: DataFrame, id_col: str = "id") -> DataFrame:
    """Dated article rows compacted to ``(id, _min_date, n)``: ``n`` copies per date.

    A record delivered in many identical copies becomes one row, so it is
    never a hot join key; its copies are restored by multiplying edges.
    """
    return (
        info.where(F.col(MIN_DATE).isNotNull())
        .groupBy(id_col, MIN_DATE)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def prune_edges(cits: DataFrame, info: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Citation rows turned into edge rows (citing text, cited text), not deduplicated.

    Two equi-joins with the compacted article dates, a filter on the dates
    and an expansion by the number of copies on each side — all inside
    whole-stage code generation.
    """
    return match_copies(cits, date_copies(info, columns.pub_id), columns)


def match_copies(cits: DataFrame, copies: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """:func:`prune_edges` with article dates that :func:`date_copies` has already compacted."""
    c = cits.select(columns.citing, columns.cited).where(
        F.col(columns.citing).isNotNull() & F.col(columns.cited).isNotNull()
    )
    a = copies.select(F.col(columns.pub_id).alias(columns.citing), F.col(MIN_DATE).alias("_a_d"), F.col("n").alias("_a_n"))
    b = copies.select(F.col(columns.pub_id).alias(columns.cited), F.col(MIN_DATE).alias("_b_d"), F.col("n").alias("_b_n"))
    matched = c.join(a, columns.citing).join(b, columns.cited).where(F.col("_b_d") < F.col("_a_d"))
    return matched.select(
        columns.citing,
        columns.cited,
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_a_n") * F.col("_b_n"))).alias("_k"),
    ).drop("_k")


def clean_dates(info: DataFrame, id_col: str = "id", date_col: str = "publication_date", seed: int = 42) -> DataFrame:
    """Replace the raw date with its filled, parsed date; drop rows that fail."""
    return info.withColumn(date_col, parse_filled_date(filled_date(F.col(id_col), F.col(date_col), seed))).where(
        F.col(date_col).isNotNull()
    )


def ids_to_numeric(df: DataFrame, column: str) -> DataFrame:
    """Strip one leading ``pub.`` and cast strictly to bigint (fails on bad ids)."""
    return df.withColumn(column, numeric_id_strict(F.col(column), what=column))


def define_source_target(edges: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Rename the citing/cited columns to ``source``/``target``."""
    return edges.withColumnsRenamed({columns.citing: "source", columns.cited: "target"})


@dataclass
class PreparedGraph:
    """Outputs of :func:`prepare_graph`.

    ``edges``: ``source, target`` (bigint). ``publications``: ``id`` (bigint),
    ``publication_date`` (filled date), ``_min_date``. ``dated_articles``:
    the article rows that took part in pruning, with text id and
    ``_min_date`` — a cheap source of a topological order for the DAG check.
    """

    edges: DataFrame
    publications: DataFrame
    dated_articles: DataFrame


def dated_articles(pubs: DataFrame, config: RankConfig = RankConfig()) -> DataFrame:
    """Articles of the configured type with ``_min_date``, after the cutoff."""
    cols = config.columns
    info = add_min_date(select_publications(pubs, cols, config.type_value), cols.pub_date)
    return filter_date_cutoff(info, config.date_cutoff, cols.pub_date)


def prepare_graph(pubs: DataFrame, cits: DataFrame, config: RankConfig = RankConfig()) -> PreparedGraph:
    """Full preparation: edges and prepared publications (lazy DataFrames)."""
    cols = config.columns
    info = dated_articles(pubs, config)
    edges = prune_edges(select_citations(cits, cols), info, cols)
    edges = define_source_target(
        ids_to_numeric(ids_to_numeric(edges, cols.cited), cols.citing), cols
    ).select("source", "target")
    prepared = clean_dates(info, cols.pub_id, cols.pub_date, config.seed)
    prepared = ids_to_numeric(prepared, cols.pub_id).select(
        F.col(cols.pub_id).alias("id"),
        F.col(cols.pub_date).alias("publication_date"),
        F.col(MIN_DATE),
    )
    return PreparedGraph(edges=edges, publications=prepared, dated_articles=info)


def date_hint(dated: DataFrame, id_col: str = "id") -> DataFrame:
    """Candidate topological level per numeric vertex id: its earliest ``_min_date``.

    Along every pruned edge some cited record is strictly older than some
    citing record, so dates are nearly a topological order; ids with
    several dates are the exceptions the DAG check repairs or refutes.
    """
    return (
        dated.where(F.col(MIN_DATE).isNotNull())
        .select(numeric_id(F.col(id_col)).alias("id"), F.col(MIN_DATE))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(MIN_DATE).alias("level_date"))
        .select("id", F.datediff(F.col("level_date"), F.lit("1970-01-01")).cast("bigint").alias("level"))
    )
