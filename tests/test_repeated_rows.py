"""The duplicate-row report against its SQL statement, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from locusweave.operators.checks import RAW_SOURCE_TABLES, REPEATED_ROWS_SQL, raw_source_duplicates

TABLES = list(RAW_SOURCE_TABLES)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_report_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {
        r["table_name"]: (r["n_rows"], r["n_distinct"], r["n_repeated"])
        for r in raw_source_duplicates(spark, folder).collect()
    }
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = {}
    for t in TABLES:
        name, n, d, rep = con.execute(REPEATED_ROWS_SQL.format(table=t)).fetchone()
        want[name] = (n, d, rep)
    assert got == want
    assert any(v[2] > 0 for v in got.values())
