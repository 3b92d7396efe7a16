"""Shard loading, version upserts, sinks and the input schema guard."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citegraph.config import Columns
from citegraph.operators.quality import InputSchemaError, input_schema_check, require_input_schema
from citegraph.operators.versions import VersionTable, as_versions, merge_versions
from citegraph.sources import shards, tables
from citegraph.sources.shards import ShardError, load_shards


def write_shards(folder: str) -> list[str]:
    meta_type = pa.struct([("a", pa.int32()), ("b", pa.int32())])
    s0 = pa.table(
        {
            "id": pa.array([1], pa.int64()),
            "d": pa.array([2020], pa.int64()),
            "tags": pa.array([["a", None, "b"]], pa.list_(pa.string())),
            "meta": pa.array([{"a": 1, "b": None}], meta_type),
        }
    )
    s1 = pa.table(
        {
            "id": pa.array([2, 3], pa.int64()),
            "d": pa.array(["2020-05", None], pa.string()),
            "tags": pa.array([[], None], pa.list_(pa.string())),
            "meta": pa.array([{"a": 2, "b": 3}, None], meta_type),
        }
    )
    paths = [os.path.join(folder, "part-0.parquet"), os.path.join(folder, "part-1.parquet")]
    pq.write_table(s0, paths[0])
    pq.write_table(s1, paths[1])
    return paths


def test_shards_with_different_types_load_as_text(spark, scratch):
    write_shards(scratch)
    got = sorted(tuple(r) for r in load_shards(spark, scratch).collect())
    assert got == [
        ("1", "2020", "a,b", '{"a":1,"b":null}'),
        ("2", "2020-05", "", '{"a":2,"b":3}'),
        ("3", None, None, None),
    ]


def test_shard_transform_runs_per_shard(spark, scratch):
    write_shards(scratch)

    def keep_first_id(df):
        return df.where(F.col("id") < 3).select(F.col("id").cast("string").alias("id"))

    got = sorted(r["id"] for r in load_shards(spark, scratch, transform=keep_first_id).collect())
    assert got == ["1", "2"]
    per_file = load_shards(spark, scratch, transform=lambda df: df.select(F.count("*").alias("n")), per_file=True)
    assert sorted(r["n"] for r in per_file.collect()) == [1, 2]


def test_vanished_file_is_skipped_and_corrupt_file_fails(spark, scratch):
    paths = write_shards(scratch)
    gone = os.path.join(scratch, "part-9.parquet")
    got = load_shards(spark, paths + [gone])
    assert got.count() == 3
    with open(os.path.join(scratch, "part-2.parquet"), "wb") as fh:
        fh.write(b"made up for the test: not a parquet file")
    with pytest.raises(Exception):
        load_shards(spark, scratch).count()


def test_empty_location_fails_clearly(spark, scratch):
    with pytest.raises(ShardError):
        load_shards(spark, scratch)


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def test_version_merge_is_latest_wins_and_idempotent(spark, scratch):
    schema = "id string, publication_date string, publication_type string, title string, updated_at timestamp"
    legacy = as_versions(
        spark.createDataFrame(
            [("pub.1", "2004", "article", "Old", ts("2018-01-01")), ("pub.2", "2005", "article", "Same", ts("2019-01-01"))],
            schema,
        ),
        "legacy",
    )
    current = as_versions(
        spark.createDataFrame(
            [
                ("pub.1", "2004-03", "article", "New", ts("2020-01-01")),
                ("pub.2", "2005-01", "article", "Tie", ts("2019-01-01")),
                ("pub.3", "2006", "preprint", "Only", ts("2021-01-01")),
                (None, "2006", "article", "No id", ts("2021-01-01")),
            ],
            schema,
        ),
        "current",
    )
    once = {r["id"]: r for r in merge_versions(legacy, current).collect()}
    assert set(once) == {"pub.1", "pub.2", "pub.3"}
    assert once["pub.1"]["title"] == "New" and once["pub.1"]["origin"] == "current"
    assert once["pub.2"]["title"] == "Tie" and once["pub.2"]["origin"] == "current"
    table = VersionTable(spark, scratch)
    table.upsert(current)
    table.upsert(legacy)
    again = table.upsert(current.unionByName(legacy))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merge_versions(legacy, current).collect())


def test_schema_guard(spark):
    pubs = spark.createDataFrame([("pub.1", "2000", "article")], "id string, publication_date string, publication_type string")
    cits = spark.createDataFrame([("pub.1", 2.5)], "pub_id string, cited_id double")
    rows = {(r[0], r[1]): r for r in input_schema_check(pubs, cits, Columns())}
    assert rows[("citations", "cited_id")][4] is False
    assert rows[("publications", "id")] == ("publications", "id", True, "string", True)
    with pytest.raises(InputSchemaError):
        require_input_schema(pubs, cits)
    missing = input_schema_check(pubs, cits.drop("cited_id"), Columns())
    assert ("citations", "cited_id", False, None, False) in missing


def test_prepared_tables_round_trip(spark, scratch):
    edges = spark.createDataFrame([(2, 1), (3, 1)], "source bigint, target bigint")
    pubs = spark.createDataFrame([(1, None, None)], "id bigint, publication_date date, _min_date date")
    e_path, p_path = f"{scratch}/edges", f"{scratch}/pubs"
    tables.save_prepared(edges, pubs, e_path, p_path)
    e2, p2 = tables.resume_prepared(spark, e_path, p_path)
    assert sorted(tuple(r) for r in e2.collect()) == [(2, 1), (3, 1)]
    assert p2.count() == 1
    assert tables.run_folder("s3://bucket/out/", test=True, now=datetime(2025, 1, 2, 3, 4, 5)) == "s3://bucket/out/20250102_030405/test"


def test_reopened_version_table_keeps_its_rows(spark, scratch):
    row = "id string, publication_date string, publication_type string, title string, updated_at timestamp"
    one = lambda i: as_versions(spark.createDataFrame([(i, "2001", "article", "t", None)], row), "current")
    VersionTable(spark, scratch + "/versions").upsert(one("a"))
    assert VersionTable(spark, scratch + "/versions").upsert(one("b")).count() == 2


def test_tasks_read_footers_and_leave_other_storage_to_spark(spark, scratch, monkeypatch):
    paths = write_shards(scratch)
    asked = []
    monkeypatch.setattr(shards, "_schema_of", lambda _, path: asked.append(path) or "from Spark")
    groups = shards.group_by_schema(spark, [*paths, "elsewhere://bucket/part.parquet"])
    assert asked == ["elsewhere://bucket/part.parquet"] == groups.pop("from Spark")
    assert sorted(p for own in groups.values() for p in own) == sorted(paths)
    assert len(groups) > 1
