"""The whole ranking job: writing results, resuming from saved tables, options."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from citegraph import cli
from citegraph.config import RankConfig
from citegraph.operators.pagerank import pagerank
from citegraph.plans import reports
from citegraph.plans.ranking import CLEAN_COLUMNS, RankingJob
from citegraph.sources import tables


def rows(df):
    return sorted(
        (r["id"], str(r["publication_date"]), round(r["pagerank"], 12), round(r["rescaled_pr"], 9)) for r in df.collect()
    )


def test_written_results_and_resume_equal_a_fresh_run(spark, small_dir, scratch):
    job = RankingJob.from_dir(spark, small_dir)
    written = job.write(os.path.join(scratch, "runs"), test=True)
    assert set(written) == {"pr_norm_full", "pr_norm_clean"}
    assert "/test/" in written["pr_norm_clean"]
    clean = spark.read.parquet(written["pr_norm_clean"])
    assert clean.columns == CLEAN_COLUMNS
    e_path, p_path = os.path.join(scratch, "edges"), os.path.join(scratch, "pubs")
    tables.save_prepared(job.edges, job.publications, e_path, p_path)
    resumed = RankingJob.from_dir(spark, small_dir)
    resumed.resume(*tables.resume_prepared(spark, e_path, p_path))
    assert rows(resumed.clean_result) == rows(clean)
    full = spark.read.parquet(written["pr_norm_full"])
    assert {"_min_date", "quarter", "rescaled_mean_pr", "rescaled_std_pr", "nn_rescaled_pr"} <= set(full.columns)
    assert full.agg(F.max("nn_rescaled_pr")).first()[0] == 1.0 + 1e-13


def test_out_degree_filter_changes_the_window_not_the_scores(spark, small_dir):
    plain = RankingJob.from_dir(spark, small_dir)
    filtered = RankingJob.from_dir(spark, small_dir, RankConfig(filter_out_degree=True))
    assert filtered.full_result.where(F.col("out_degree") == 0).count() == 0
    pr_plain = {r["id"]: r["pagerank"] for r in plain.ranked.collect()}
    for r in filtered.full_result.select("id", "pagerank").collect():
        assert r["pagerank"] == pr_plain[r["id"]]


def test_non_normalised_run_writes_ranked_rows(spark, small_dir, scratch):
    job = RankingJob.from_dir(spark, small_dir, RankConfig(time_normalise=False, aggregation="month"))
    written = job.write(os.path.join(scratch, "plain"))
    assert list(written) == ["pr_non_norm"]
    assert spark.read.parquet(written["pr_non_norm"]).count() == job.ranked.count()


def test_capped_rounds_equal_power_iteration(spark, small_dir):
    for rounds in (1, 5):
        job = RankingJob.from_dir(spark, small_dir, RankConfig(iterations=rounds))
        power = pagerank(job.edges, iterations=rounds, method="power").ranks
        want = {r["id"]: r["pagerank"] for r in power.collect()}
        for r in job.metrics.table.collect():
            assert abs(r["pagerank"] - want[r["id"]]) < 1e-15


def test_saved_graph_gives_the_result_of_a_fresh_run(spark, small_dir):
    changed = RankConfig(damping=0.85, aggregation="month", filter_out_degree=True)
    fresh = RankingJob.from_dir(spark, small_dir, changed)
    assert rows(reports.rerank_saved_graph(spark, small_dir)) == rows(fresh.clean_result)


def test_closing_a_job_releases_its_tables(spark, small_dir):
    spark.catalog.clearCache()
    with RankingJob.from_dir(spark, small_dir) as job:
        held = job.degrees
        assert held.is_cached
    assert not held.is_cached


def test_age_balance_adds_up(spark, small_dir):
    found = reports.age_balance_report(spark, small_dir).collect()
    n = sum(r["articles"] for r in found)
    assert n == reports.rank_and_normalise(spark, small_dir).count()
    assert sum(r["top_raw"] for r in found) == sum(r["top_normalised"] for r in found) == -(-n // 100)


def test_rank_shift_orders_rows_by_both_scores(spark, small_dir):
    result = reports.rank_and_normalise(spark, small_dir).collect()
    found = reports.rescaled_rank_shift(spark, small_dir).collect()
    assert sorted(r["raw_rank"] for r in found) == sorted(r["rescaled_rank"] for r in found) == list(range(1, len(result) + 1))
    assert all(r["shift"] == r["raw_rank"] - r["rescaled_rank"] for r in found)
    scores = {}
    for r in result:
        scores.setdefault((r["id"], r["publication_date"]), []).append((r["pagerank"], r["rescaled_pr"]))
    found = [r for r in found if len(scores[r["id"], r["publication_date"]]) == 1]  # copies of a record differ in score
    for at, rank in enumerate(("raw_rank", "rescaled_rank")):
        inorder = [scores[r["id"], r["publication_date"]][0][at] for r in sorted(found, key=lambda r: r[rank])]
        assert all(a >= b - 1e-9 for a, b in zip(inorder, inorder[1:]))


def test_summary_of_a_hand_made_graph(spark, scratch):
    pubs = [("pub.1", "2000"), ("pub.2", "2001"), ("pub.3", "2002"), ("pub.4", "2003-05"), ("pub.5", "n.d.")]
    pubs = [(*p, "article") for p in pubs] + [("pub.6", "2004", "preprint")]
    # A repeated row, an undated and a later cited article, a citing preprint and a null; five rows remain.
    cites = [(2, 1), (2, 1), (3, 1), (3, 2), (4, 3), (4, 5), (1, 4), (6, 1)]
    cites = [(f"pub.{a}", f"pub.{b}") for a, b in cites] + [("pub.2", None)]
    spark.createDataFrame(pubs, "id string, publication_date string, publication_type string").write.parquet(f"{scratch}/publications.parquet")
    spark.createDataFrame(cites, "pub_id string, cited_id string").write.parquet(f"{scratch}/citations.parquet")
    assert reports.graph_summary(spark, scratch).first().asDict() == {
        "raw_publications": 6, "raw_citations": 9, "articles": 5, "edges": 5, "distinct_edges": 4, "vertices": 4,
        "zero_out": 1, "zero_in": 1, "ranked_rows": 4, "window_size": 1, "result_rows": 0,
    }


def test_smoke_run_and_command_line_equal_the_job_on_single_files(spark, small_dir, scratch):
    want = rows(reports.rank_and_normalise(spark, small_dir))
    assert rows(reports.rank_test_mode(spark, small_dir)) == want
    inputs = ["--publications", f"{small_dir}/publications.parquet", "--citations", f"{small_dir}/citations.parquet"]
    args = cli.parser().parse_args([*inputs, "--output-base", scratch])
    written = cli.run(spark, args)
    assert rows(spark.read.parquet(written["pr_norm_clean"])) == want
    args.resume_edges = "edges"
    with pytest.raises(ValueError, match="together"):
        cli.run(spark, args)
