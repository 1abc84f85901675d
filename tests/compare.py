"""Order-insensitive comparison of query results with float tolerance."""

import math

import duckdb

TABLES = [
    "accounts", "follows", "follow_events", "adjacency_lines", "rank_runs", "rank_checkpoints",
    "orders", "lineitem", "part",
]


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) if not isinstance(v, float) else (2, 0) for v in row)


def _sortable(row):
    return tuple((x is None, "" if x is None else (round(x, 9) if isinstance(x, float) else x)) for x in row)


def same_rows(cols, left, right, rel=1e-9, abs_tol=1e-12, loose=("score", "shift")):
    """True when both row lists hold the same multiset of rows up to float tolerance."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    float_cols = {i for i, c in enumerate(cols) if any(isinstance(r[i], float) for r in left + right)}
    keys = [i for i in range(len(cols)) if i not in float_cols]

    def order(row):
        return tuple(_sortable([_norm(row[i]) for i in keys])) + tuple(_sortable([_norm(row[i]) for i in sorted(float_cols)]))

    a = sorted((tuple(_norm(v) for v in r) for r in left), key=order)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=order)
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if i in float_cols and x is not None and y is not None:
                tol = 1.5e-6 if cols[i] in loose else abs_tol
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=tol):
                    return False, f"column {cols[i]}: {x!r} vs {y!r} in {ra} / {rb}"
            elif x != y:
                return False, f"column {cols[i]}: {x!r} vs {y!r} in {ra} / {rb}"
    return True, ""
