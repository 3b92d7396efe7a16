"""Each report with a reference SQL file equals that SQL run by DuckDB.

The SQL files in ``citegraph/sql`` state what a report returns over the
raw tables; here both run on the smallest sample and on the sample with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from citegraph.plans import reports
from tests.conftest import as_multiset

SQL_DIR = Path(reports.__file__).resolve().parent.parent / "sql"
TABLES = ("publications", "citations", "legacy_publications", "teleport_weights")
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, sample, name):
    folder = request.getfixturevalue(sample)
    expected = as_multiset(run_sql(folder, (SQL_DIR / f"{name}.sql").read_text()))
    got = as_multiset(getattr(reports, name)(spark, folder).collect())
    assert got == expected
