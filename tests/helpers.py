"""Comparison of Spark results with DuckDB statements over the same tables."""

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.00001")), "f") if v == v else "nan"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canonical(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, root: str, sql: str):
    """Return (ok, message) comparing a Spark DataFrame with DuckDB SQL as multisets."""
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    a, b = canonical(got), canonical(expected)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    extra = [r for r in a if r not in sb][:5]
    missing = [r for r in b if r not in sa][:5]
    return False, f"{len(a)} vs {len(b)} rows; extra {extra}; missing {missing}"
