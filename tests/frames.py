"""Comparison of a Spark result with an independently computed one."""

import math

import pandas as pd


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _missing(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys, tol: float = 1e-6):
    actual, expected = _normal(actual), _normal(expected[list(actual.columns)])
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual.sort_values(list(keys)).reset_index(drop=True)
    e = expected.sort_values(list(keys)).reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if _missing(x):
                assert _missing(y), (c, i, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert y is not None and abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (c, i, x, y)
            else:
                assert x == y, (c, i, a.iloc[i].to_dict(), e.iloc[i].to_dict())
