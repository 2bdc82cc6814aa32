"""Helpers to compare job results with their reference statements.

Both sides are reduced to lists of plain Python tuples: doubles to 9
significant digits, arrays to tuples, everything else as is.  The comparison
is on the multiset of rows, and optionally on row order.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

from storepulse.schemas import TABLES


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def normalize_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def duckdb_views(root: str):
    """A DuckDB connection with one view per table under ``root``."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


_DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
    "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "BIGINT[]": "array<bigint>",
}


def spark_type_of_duckdb(t: str) -> str:
    """The Spark type name matching a DuckDB result column type."""
    t = str(t)
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return _DUCK_TO_SPARK.get(t, t.lower())


def compare_with_sql(df, con, sql: str, ordered: bool = False) -> str | None:
    """Return a description of the first difference, or None when equal."""
    rel = con.sql(sql)
    if [c.lower() for c in rel.columns] != [c.lower() for c in df.columns]:
        return f"columns differ: {df.columns} vs {rel.columns}"
    want_types = [spark_type_of_duckdb(t) for t in rel.types]
    have_types = [f.dataType.simpleString() for f in df.schema.fields]
    if want_types != have_types:
        return f"types differ: {have_types} vs {want_types}"
    expected = normalize_rows(rel.fetchall())
    actual = normalize_rows(df.collect())
    if ordered:
        if expected != actual:
            for i, (a, e) in enumerate(zip(actual, expected)):
                if a != e:
                    return f"row {i} differs: {a} vs {e}"
            return f"row counts differ: {len(actual)} vs {len(expected)}"
        return None
    ca, ce = Counter(actual), Counter(expected)
    if ca != ce:
        extra = list((ca - ce).elements())[:3]
        missing = list((ce - ca).elements())[:3]
        return (f"{len(actual)} vs {len(expected)} rows; only in job: {extra}; "
                f"only in the SQL result: {missing}")
    return None
