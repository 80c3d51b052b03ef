"""Row comparison helpers for Spark results against DuckDB results."""

from __future__ import annotations

import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_rows(records) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in records]


def same_rows(got, want) -> bool:
    return sorted(as_rows(got), key=repr) == sorted(as_rows(want), key=repr)
