"""Comparing a Spark result with the DuckDB reference SQL as multisets of rows."""

import datetime
import math

import duckdb

from tarmac import schemas as S
from tarmac.plans import reference_sql as Q

TABLES = ("ontime_reports", "ontime_resubmissions", "airport_refs", "aircraft_legs")


def without_open_ties(source: str, folder: str) -> str:
    """Copies the tables of `source`, leaving one of the flight versions that differ yet tie in the version order.

    Any of them may survive deduplication, so reference SQL can only be compared where there are none.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    order = [c for c in S.VERSION_ORDER if c not in (S.SOURCE_FILE, S.INGESTION_TIME)] + ["delivery_file", "delivered_at"]
    key = [Q.FLIGHT_DATE_SQL, *S.RAW_KEY[1:], *order]
    for t in TABLES:
        rows = f"SELECT * FROM {t}"
        if t in ("ontime_reports", "ontime_resubmissions"):
            rows += f" QUALIFY dense_rank() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(S.FLIGHT_COLUMNS)}) = 1"
        con.execute(f"COPY ({rows}) TO '{folder}/{t}.parquet' (FORMAT parquet)")
    return folder


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def compare(spark_df, folder: str, sql: str, ignore=()):
    """Returns a list of differences (empty when the results agree)."""
    cols, ref = duckdb_rows(folder, sql)
    got_cols = [c for c in spark_df.columns if c not in ignore]
    want_cols = [c for c in cols if c not in ignore]
    problems = []
    if got_cols != want_cols:
        return [f"columns differ: {got_cols} vs {want_cols}"]
    idx = [cols.index(c) for c in want_cols]
    got = [tuple(_norm(r[c]) for c in got_cols) for r in spark_df.select(*got_cols).collect()]
    want = [tuple(_norm(r[i]) for i in idx) for r in ref]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    gs, ws = sorted(got, key=_key), sorted(want, key=_key)
    if gs != ws:
        got_set, want_set = set(gs), set(ws)
        missing = [r for r in ws if r not in got_set][:3]
        extra = [r for r in gs if r not in want_set][:3]
        problems.append(f"rows differ; only in reference: {missing}; only in result: {extra}")
    return problems
