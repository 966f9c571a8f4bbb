"""Compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str],
                     rel: float = 1e-9, abs_tol: float = 1e-6, ordered: bool = False) -> None:
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    a = actual if ordered else sorted(actual, key=_sort_key)
    e = expected if ordered else sorted(expected, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, f"row {i} {c}: {va!r} != {ve!r}\n{ra}\n{re_}"
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), \
                        f"row {i} {c}: {va!r} != {ve!r}\n{ra}\n{re_}"
            else:
                if isinstance(va, dt.datetime) and isinstance(ve, dt.date) and not isinstance(ve, dt.datetime):
                    va = va.date()
                if isinstance(ve, dt.datetime) and isinstance(va, dt.date) and not isinstance(va, dt.datetime):
                    ve = ve.date()
                assert va == ve, f"row {i} {c}: {va!r} != {ve!r}\n{ra}\n{re_}"


def compare_with_sql(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9,
                     abs_tol: float = 1e-6) -> None:
    columns = spark_df.columns
    actual = rows_of([r.asDict() for r in spark_df.collect()], columns)
    ref = con.execute(sql).fetchdf()
    assert list(ref.columns) == columns, f"columns differ: {list(ref.columns)} != {columns}"
    expected = rows_of(ref.to_dict("records"), columns)
    assert_same_rows(actual, expected, columns, rel, abs_tol, ordered)
