"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("landing_files", "registration_rows", "charger_rows", "console_requests", "charger_commissioning")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, spark_cols, duck_rows, duck_cols, limit: int = 5) -> list[str]:
    """Differences between two results (empty when equal as multisets)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        return [f"columns differ: {list(spark_cols)} vs {list(duck_cols)}"]
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
        sa, sb = set(map(repr, a)), set(map(repr, b))
        problems += [f"only spark: {x}" for x in list(sa - sb)[:limit]]
        problems += [f"only duckdb: {x}" for x in list(sb - sa)[:limit]]
        return problems
    for x, y in zip(a, b):
        if not _close(x, y):
            problems.append(f"spark {x}\n   duckdb {y}")
            if len(problems) >= limit:
                break
    return problems


def joins_of_exploded_rows(df) -> list[str]:
    """For every explode in a plan, the line of the join that takes its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    exploded = [i for i, line in enumerate(plan) if "Generate explode" in line]
    return [next(plan[j] for j in range(i, -1, -1) if depth[j] < depth[i] and "Join" in plan[j]) for i in exploded]
