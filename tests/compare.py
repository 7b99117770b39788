"""Comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.generic):
        return v.item()
    return v


def _close(a, b, rel, abs_tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return str(a) == str(b)


def _numeric(s: pd.Series) -> bool:
    return pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-9):
    """Same columns, same rows (matched by ``keys``), values equal within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if keys:
        actual = actual.sort_values(list(keys), na_position="first").reset_index(drop=True)
        expected = expected.sort_values(list(keys), na_position="first").reset_index(drop=True)
    for c in actual.columns:
        a, b = actual[c], expected[c]
        if _numeric(a) and _numeric(b):
            x, y = a.astype("float64").to_numpy(), b.astype("float64").to_numpy()
            ok = np.isclose(x, y, rtol=rel, atol=abs_tol) | (np.isnan(x) & np.isnan(y))
            bad = np.flatnonzero(~ok)
            assert len(bad) == 0, f"column {c} row {bad[0]}: {x[bad[0]]!r} != {y[bad[0]]!r}"
            continue
        for i in range(len(a)):
            assert _close(a.iat[i], b.iat[i], rel, abs_tol), f"row {i} column {c}: {a.iat[i]!r} != {b.iat[i]!r}"


def assert_matches_sql(df, con, sql, keys, rel=1e-9, abs_tol=1e-9):
    assert_frames_match(df.toPandas(), con.execute(sql).df(), keys, rel, abs_tol)
