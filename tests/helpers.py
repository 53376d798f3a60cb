"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb

AD_TABLES = ("ad_events", "ad_log_lines", "app_dict_lines", "app_store", "stop_words", "geo_responses")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in AD_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def sql_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=repr)


def assert_same_rows(df, con, sql):
    got = rows_of(df)
    want = sql_rows(con, sql, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        extra = sorted(set(map(repr, got)) - set(map(repr, want)))[:5]
        missing = sorted(set(map(repr, want)) - set(map(repr, got)))[:5]
        raise AssertionError(f"unexpected {extra}\nmissing {missing}")


def make_events(spark, rows):
    """Event rows from dicts; unlisted columns are "" or 0."""
    from adpulse.schema import EVENT_SCHEMA, LOG_FIELDS

    defaults = {"string": "", "int": 0, "double": 0.0}
    data = [tuple(r.get(name, defaults[kind]) for name, kind in LOG_FIELDS) for r in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def raw_line(values: dict) -> str:
    """An 85-field raw log line; unlisted fields are empty."""
    from adpulse.schema import LOG_FIELDS

    return ",".join(str(values.get(name, "")) for name, _ in LOG_FIELDS)
