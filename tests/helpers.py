"""Comparison helpers: run SQL on DuckDB over the same Parquet tables, compare row multisets."""

import datetime
import decimal
from collections import Counter

import duckdb

TABLES = ["person_feed", "feed_files", "postcode_lookup", "person_store", "match_labels"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def spark_rows(df):
    return [canon(tuple(r)) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str):
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = Counter(spark_rows(df))
    want = Counter(canon(tuple(r)) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
