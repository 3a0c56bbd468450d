"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from turnstile.plans import jobs, training
from turnstile.plans.reference_sql import ORACLE_SQL


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def as_multiset(rows):
    out = [tuple(norm(v) for v in r) for r in rows]
    key = lambda t: tuple((x is None, f"{x:.6f}" if isinstance(x, float) else str(x)) for x in t)
    return sorted(out, key=key)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    cols, expected = duck(data_dir, ORACLE_SQL[name])
    got_df = (getattr(jobs, name, None) or getattr(training, name))(spark, data_dir)
    got = [tuple(r[c] for c in cols) for r in got_df.collect()]
    got, expected = as_multiset(got), as_multiset(expected)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(same(x, y) for x, y in zip(g, e)), (g, e)
