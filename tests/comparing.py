"""Helpers that compare job results with reference SQL and build small tables."""

import datetime as dt
import math
import os

import duckdb

from curatorium.sources.catalog import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_views(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, expect_rows=True):
    got, want = spark_rows(df), duck_rows(con, sql)
    if expect_rows:
        assert want, "reference query returned no rows"
    in_got, in_want = set(got), set(want)
    missing = [r for r in want if r not in in_got]
    extra = [r for r in got if r not in in_want]
    assert got == want, f"{len(got)} vs {len(want)} rows; missing {missing[:3]}; extra {extra[:3]}"


def table_df(spark, name, rows):
    """A DataFrame with a catalog table's declared schema from hand-written tuples."""
    return spark.createDataFrame(rows, SCHEMAS[name])
