"""Named reports over a data folder: one function per report.

Every function takes a Spark session and a folder holding one
``<table>.parquet`` per input table (``publications``, ``citations``,
``legacy_publications``, ``teleport_weights``) and returns a DataFrame.
All use the job's default options: type ``article``, no cutoff, seed 42,
damping 0.5, tolerance 1e-13, quarter windows.

Reports that write (streams, upserts, smoke runs) write under the
session's shared work folder (``spark.checkpoint.dir``), in a fresh
folder per call, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citegraph.config import RankConfig
from citegraph.functions.dates import filled_date, min_date, parse_filled_date, period_key
from citegraph.operators import cocitation
from citegraph.operators import graph as G
from citegraph.operators import quality as Q
from citegraph.operators import sketches as S
from citegraph.operators import normalise as N
from citegraph.operators.normalise import add_period, rolling_stats
from citegraph.operators.pagerank import pagerank as run_pagerank
from citegraph.operators.pagerank import teleport_shares
from citegraph.operators.positions import chronological_positions, global_positions, rank_correlation
from citegraph.operators.prepare import (
    MIN_DATE,
    compact_dates,
    dated_articles,
    filter_date_cutoff,
    select_publications,
)
from citegraph.operators.versions import VersionTable, as_versions
from citegraph.plans.ranking import RankingJob, clean_result
from citegraph.session import cut_lineage, new_work_dir
from citegraph.sources import tables
from citegraph.sources.shards import load_shards
from citegraph.streaming import ingest

DEFAULT = RankConfig()


def _pubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "publications")


def _cits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "citations")


def _job(spark: SparkSession, data_dir: str, config: RankConfig = DEFAULT) -> RankingJob:
    return RankingJob.from_dir(spark, data_dir, config)


# --- dates and selection -------------------------------------------------


def select_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication rows of type ``article`` (exact match) with id and raw date text."""
    return select_publications(_pubs(spark, data_dir), DEFAULT.columns, DEFAULT.type_value)


def min_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every publication row with the earliest date its partial date allows."""
    p = _pubs(spark, data_dir)
    return p.select("id", "publication_date", min_date(F.col("publication_date")).alias(MIN_DATE))


def filled_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated publication rows with their reproducibly completed date text."""
    p = _pubs(spark, data_dir).where(F.col("publication_date").isNotNull())
    return p.select(
        "id", "publication_date", filled_date(F.col("id"), F.col("publication_date"), DEFAULT.seed).alias("filled_date")
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication rows whose filled date reads as a real date, with that date."""
    p = _pubs(spark, data_dir)
    parsed = parse_filled_date(filled_date(F.col("id"), F.col("publication_date"), DEFAULT.seed))
    return p.select("id", parsed.alias("publication_date")).where(F.col("publication_date").isNotNull())


def articles_before_cutoff(spark: SparkSession, data_dir: str, cutoff: str = "2015-01-01") -> DataFrame:
    """Articles whose earliest possible date lies strictly before ``cutoff``."""
    info = dated_articles(_pubs(spark, data_dir), DEFAULT)
    return filter_date_cutoff(info, cutoff).select("id", "publication_date", MIN_DATE)


def date_precision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (type, date form) with how many give a minimum date and how many read."""
    return Q.date_precision_profile(_pubs(spark, data_dir), DEFAULT.columns, DEFAULT.seed)


# --- preparation and graph -----------------------------------------------


def prepare_graph_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with filled dates, earliest possible dates and numeric ids."""
    return _job(spark, data_dir).prepared.publications


def prepare_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned citation edge list with numeric ids (not deduplicated)."""
    return _job(spark, data_dir).prepared.edges


def period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, quarter and month keys of each prepared publication."""
    pubs = _job(spark, data_dir).prepared.publications
    d = F.col("publication_date")
    return pubs.select(
        "id",
        "publication_date",
        period_key("year", d).alias("year"),
        period_key("quarter", d).alias("quarter"),
        period_key("month", d).alias("month"),
    )


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id at either end of a pruned edge."""
    return G.graph_vertices(_job(spark, data_dir).edges)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations received and made per vertex, repeated edges counted."""
    return _job(spark, data_dir).degrees


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vertices per in-degree value."""
    deg = _job(spark, data_dir).degrees
    return deg.groupBy("in_degree").agg(F.count(F.lit(1)).alias("vertices"))


def most_cited(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` vertices by pruned in-degree (ties by id), ranked from 1."""
    deg = _job(spark, data_dir).degrees
    best = deg.orderBy(F.col("in_degree").desc(), F.col("id").asc()).limit(top)
    # At most ``top`` rows remain, so one ordered window is fine.
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("in_degree").desc(), F.col("id").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "id", "in_degree")


def citation_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows per citation lag in years (citing minus cited earliest year)."""
    cols = DEFAULT.columns
    info = dated_articles(_pubs(spark, data_dir), DEFAULT).where(F.col(MIN_DATE).isNotNull())
    cits = _cits(spark, data_dir).select(cols.citing, cols.cited)
    compact = cut_lineage(compact_dates(info, cols.pub_id))
    a = compact.select(F.col(cols.pub_id).alias(cols.citing), F.col("dates").alias("ad"))
    b = compact.select(F.col(cols.pub_id).alias(cols.cited), F.col("dates").alias("bd"))
    pairs = (
        cits.join(a, cols.citing)
        .join(b, cols.cited)
        .select(F.explode("ad").alias("x"), "bd")
        .select("x", F.explode("bd").alias("y"))
        .where(F.col("y.d") < F.col("x.d"))
    )
    lag = (F.year("x.d") - F.year("y.d")).cast("int")
    return pairs.groupBy(lag.alias("lag_years")).agg(F.sum(F.col("x.n") * F.col("y.n")).cast("bigint").alias("edges"))


def is_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: whether the pruned citation graph has no directed cycle."""
    job = _job(spark, data_dir)
    return spark.createDataFrame([(bool(G.is_dag(job.edges, job.hint)),)], "is_dag boolean")


def cycle_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct edges left after trimming everything that cannot lie on a cycle."""
    job = _job(spark, data_dir)
    return G.edges_on_cycles(job.edges, job.hint)


def citation_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest chain of citations starting at each vertex."""
    job = _job(spark, data_dir)
    return G.citation_depth(job.edges, job.hint)


def teleport_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teleport weights checked against the graph, with normalised shares."""
    weights = tables.read_table(spark, data_dir, "teleport_weights")
    return teleport_shares(weights, G.graph_vertices(_job(spark, data_dir).edges))


# --- ranking ---------------------------------------------------------------


def pagerank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds and last L1 change of default power-iteration PageRank."""
    job = _job(spark, data_dir)
    res = run_pagerank(job.edges, DEFAULT.damping, DEFAULT.epsilon, DEFAULT.iterations, method="power", degrees=job.degrees)
    return spark.createDataFrame([(int(res.iterations), float(res.last_change))], "iterations bigint, last_change double")


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every vertex of the pruned graph (``id, pagerank``)."""
    job = _job(spark, data_dir)
    res = run_pagerank(
        job.edges, DEFAULT.damping, DEFAULT.epsilon, DEFAULT.iterations, method="series", degrees=job.degrees, levels=job.levels
    )
    return res.ranks


def personalised_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank whose random jumps follow the teleport weights."""
    job = _job(spark, data_dir)
    weights = tables.read_table(spark, data_dir, "teleport_weights")
    res = run_pagerank(
        job.edges, DEFAULT.damping, DEFAULT.epsilon, DEFAULT.iterations, weights, method="series", degrees=job.degrees, levels=job.levels
    )
    return res.ranks


def graph_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank and degrees of every vertex of the (acyclic) pruned graph."""
    return _job(spark, data_dir).metrics.table


def rank_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph metrics joined to the prepared publications (the un-normalised result)."""
    return _job(spark, data_dir).ranked


def max_period_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the busiest year, quarter and month among ranked publications."""
    ranked = _job(spark, data_dir).ranked
    rows = [(p, max_period_size_of(ranked, p)) for p in ("year", "quarter", "month")]
    return spark.createDataFrame(rows, "period string, w bigint")


def max_period_size_of(ranked: DataFrame, period: str) -> int:
    """Window size ``w`` for ``period``; unknown periods raise ``ValueError``."""
    return N.max_period_size(ranked, period)


def chronological_positions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked publications with quarter key and position in (date, id) order."""
    ranked = add_period(_job(spark, data_dir).ranked, "quarter")
    return chronological_positions(ranked)


def _window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _job(spark, data_dir)
    ranked = add_period(job.ranked, "quarter")
    w = N.max_period_size(ranked, "quarter")
    return rolling_stats(chronological_positions(ranked), DEFAULT.field, w)


def rolling_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred rolling mean and sample deviation of PageRank per position."""
    stats = _window_stats(spark, data_dir)
    return stats.select("id", "publication_date", "position", "rescaled_mean_pr", "rescaled_std_pr")


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of PageRank against its window, for complete and varied windows."""
    z = rolling_zscore_of(_window_stats(spark, data_dir))
    return z.select("id", "publication_date", "position", "rescaled_pr")


def rolling_zscore_of(stats: DataFrame) -> DataFrame:
    return N.rolling_zscore(stats, DEFAULT.field)


def rank_and_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published result: age-normalised scores of ranked publications."""
    return _job(spark, data_dir).clean_result


def rank_and_normalise_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full normalised result, with period key, window mean and deviation."""
    return _job(spark, data_dir).full_result


def rescaled_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far normalisation moves each result row in the overall ranking."""
    res = cut_lineage(_job(spark, data_dir).clean_result)
    raw = global_positions(
        res,
        [F.col("pagerank").desc(), F.col("id").asc(), F.col("publication_date").asc(), F.col("rescaled_pr").desc()],
        name="raw_rank",
        start=1,
    )
    both = global_positions(
        raw,
        [F.col("rescaled_pr").desc(), F.col("id").asc(), F.col("publication_date").asc()],
        name="rescaled_rank",
        start=1,
    )
    return both.select(
        "id",
        "publication_date",
        "raw_rank",
        "rescaled_rank",
        (F.col("raw_rank") - F.col("rescaled_rank")).alias("shift"),
    )


def approx_quarter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of normalised scores per quarter."""
    return S.quarter_quantiles(_job(spark, data_dir).full_result)


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of vertices of the pruned graph."""
    return S.approx_vertex_count(_job(spark, data_dir).edges)


def approx_heavy_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cited ids holding at least 1% of all citation rows."""
    return S.heavy_hitters(_cits(spark, data_dir), "cited_id", share=0.01)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row report with the size of every stage of the default run."""
    job = _job(spark, data_dir)
    pubs, cits = job.publications_raw, job.citations_raw
    deg = job.degrees
    ranked = job.ranked
    normalised = job.normalised
    counts = {
        "raw_publications": pubs.count(),
        "raw_citations": cits.count(),
        "articles": select_publications(pubs, job.config.columns, job.config.type_value).count(),
        "edges": job.edges.count(),
        "distinct_edges": G.distinct_edges(job.edges).count(),
        "vertices": deg.count(),
        "zero_out": deg.where(F.col("out_degree") == 0).count(),
        "zero_in": deg.where(F.col("in_degree") == 0).count(),
        "ranked_rows": ranked.count(),
        "window_size": int(normalised.window),
        "result_rows": clean_result(normalised.table).count(),
    }
    names = list(counts)
    return spark.createDataFrame([tuple(int(counts[n]) for n in names)], ", ".join(f"{n} bigint" for n in names))


# --- data quality ----------------------------------------------------------


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured input columns: present, and of a usable type."""
    rows = Q.input_schema_check(_pubs(spark, data_dir), _cits(spark, data_dir), DEFAULT.columns)
    return spark.createDataFrame(rows, Q.SCHEMA_CHECK_TYPE)


def validate_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication rows the job would lose or fail on, with their issues."""
    quarantined, _ = Q.validate_publications(_pubs(spark, data_dir), DEFAULT.columns, DEFAULT.type_value, DEFAULT.seed)
    return quarantined


def citation_prune_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every citation row with why preparation keeps or drops it and its edge count."""
    info = dated_articles(_pubs(spark, data_dir), DEFAULT)
    return Q.citation_prune_reasons(_cits(spark, data_dir), info, DEFAULT.columns)


def prune_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation rows and edges per prune reason."""
    return Q.prune_summary(citation_prune_reasons(spark, data_dir))


def duplicate_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring in more than one publication row, and whether copies agree."""
    return Q.duplicate_publications(_pubs(spark, data_dir))


def merge_publication_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every record over the legacy and current extracts."""
    table = VersionTable(spark, new_work_dir(spark, "publication-versions"))
    table.upsert(as_versions(tables.read_table(spark, data_dir, "legacy_publications"), "legacy"))
    return table.upsert(as_versions(_pubs(spark, data_dir), "current"))


# --- shards ----------------------------------------------------------------


def _extract_paths(data_dir: str) -> list[str]:
    return [tables.table_path(data_dir, "publications"), tables.table_path(data_dir, "legacy_publications")]


def load_publication_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both publication extracts as one all-text table."""
    return load_shards(spark, _extract_paths(data_dir))


def article_selection(df: DataFrame) -> DataFrame:
    """Per-shard transform: rows of type ``article``, id and date as text."""
    return select_publications(df, DEFAULT.columns, DEFAULT.type_value)


def load_shards_with_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both publication extracts through the article selection, stacked."""
    return load_shards(spark, _extract_paths(data_dir), transform=article_selection)


# --- streams ---------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_prune_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges appended by streaming the citation rows through the pruning."""
    path = tables.table_path(data_dir, "citations")
    source = ingest.StreamSource.for_table(spark, path)
    articles = dated_articles(_pubs(spark, data_dir), DEFAULT)
    out, ck = _stream_dirs(spark, "stream-edges")
    q = ingest.prune_citations_stream(spark, source, _cits(spark, data_dir).schema, articles, out, ck)
    q.awaitTermination()
    return spark.read.parquet(out)


def stream_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex degrees maintained while the citation rows stream in."""
    path = tables.table_path(data_dir, "citations")
    source = ingest.StreamSource.for_table(spark, path)
    articles = dated_articles(_pubs(spark, data_dir), DEFAULT)
    out, ck = _stream_dirs(spark, "stream-degrees")
    q = ingest.vertex_degrees_stream(spark, source, _cits(spark, data_dir).schema, articles, out, ck)
    q.awaitTermination()
    return ingest.latest_rows(spark, out, "id", ["in_degree", "out_degree"])


def stream_citation_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation rows and unusable references per UTC load day, from a stream."""
    path = tables.table_path(data_dir, "citations")
    source = ingest.StreamSource.for_table(spark, path)
    out, ck = _stream_dirs(spark, "stream-load-counts")
    q = ingest.citation_load_counts_stream(spark, source, _cits(spark, data_dir).schema, out, ck)
    q.awaitTermination()
    return ingest.latest_rows(spark, out, "load_day", ["n_rows", "null_refs", "blank_refs"])


def stream_validate_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication rows quarantined by row-local checks as they stream in."""
    path = tables.table_path(data_dir, "publications")
    source = ingest.StreamSource.for_table(spark, path)
    base = new_work_dir(spark, "stream-validate")
    q = ingest.validate_publications_stream(
        spark, source, _pubs(spark, data_dir).schema, f"{base}/quarantine", f"{base}/passed", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{base}/quarantine").drop("batch")


# --- smoke run -------------------------------------------------------------


def rank_test_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full job on the first shard of each input, written under a ``test`` folder."""
    pubs = tables.first_shard(spark, tables.table_path(data_dir, "publications"))
    cits = tables.first_shard(spark, tables.table_path(data_dir, "citations"))
    job = RankingJob.from_paths(spark, pubs, cits, DEFAULT)
    written = job.write(new_work_dir(spark, "rank-runs"), test=True)
    return spark.read.parquet(written["pr_norm_clean"])


def age_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per year, and how many of them are in the top hundredth by raw and by normalised score."""
    result = cut_lineage(rank_and_normalise(spark, data_dir))
    top = -(-result.count() // 100)
    year = F.year("publication_date").alias("year")
    counts = result.groupBy(year).agg(F.count(F.lit(1)).alias("articles"))
    for score, name in (("pagerank", "top_raw"), ("rescaled_pr", "top_normalised")):
        placed = global_positions(result, [F.desc(score), F.asc("id"), F.asc("publication_date")], name="_place")
        best = placed.where(F.col("_place") < top).groupBy(year).agg(F.count(F.lit(1)).alias(name))
        counts = counts.join(best, "year", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return counts


def rerank_saved_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the prepared graph, then rank it again from the saved tables alone.

    The second run uses damping 0.85 and monthly windows, and leaves out
    articles that cite nothing.
    """
    folder = new_work_dir(spark, "prepared")
    config = RankConfig(edges_path=f"{folder}/edges", publications_path=f"{folder}/publications")
    with _job(spark, data_dir, config) as job:
        job.save()
    changed = config.with_(damping=0.85, aggregation="month", filter_out_degree=True)
    return RankingJob.from_saved(spark, changed).clean_result


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten articles most strongly tied to each cited article by being cited together."""
    return cocitation.related(_job(spark, data_dir).edges)


def disruption_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether later work cites an article instead of its references or together with them."""
    return cocitation.disruption(_job(spark, data_dir).edges)


def ranking_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2015-01-01") -> DataFrame:
    """How well scores as of ``cutoff`` foretell the citations that articles received afterwards.

    One row per score with the rank correlation between both, null if either is the same everywhere.
    """
    early = _job(spark, data_dir, DEFAULT.with_(date_cutoff=cutoff)).clean_result
    now = _job(spark, data_dir).degrees.select("id", F.col("in_degree").alias("_now"))
    scores = ["in_degree", "pagerank", "rescaled_pr"]
    seen = cut_lineage(early.join(now, "id").select(*scores, (F.col("_now") - F.col("in_degree")).alias("later")))
    rows = [(score, seen.count(), rank_correlation(seen, score, "later")) for score in scores]
    return spark.createDataFrame(rows, "score string, articles bigint, rank_correlation double")
