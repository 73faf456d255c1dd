"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

# DuckDB result types and the Spark types that must stand for them.
TYPE_MAP = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')"
            )
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=repr)


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    con = connect(data_dir)
    rel = con.sql(sql)
    expected_types = [TYPE_MAP.get(str(t), str(t)) for t in rel.types]
    expected = rel.df()
    got_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert list(df.columns) == list(expected.columns)
    assert got_types == expected_types, (got_types, expected_types)
    got = df.toPandas()
    assert len(got) == len(expected)
    assert rows(got) == rows(expected)
