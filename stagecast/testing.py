"""Helpers to compare a Spark result with reference rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable


def canonical(value, places: int = 6):
    """A hashable, order-stable form of a value: doubles rounded, arrays and maps flattened."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        rounded = round(value, places)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, dict):
        return tuple(sorted((canonical(k), canonical(v)) for k, v in value.items()))
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v, places) for v in value)
    if hasattr(value, "as_py"):
        return canonical(value.as_py(), places)
    if getattr(value, "tzinfo", None) is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value.isoformat()
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return canonical(float(value), places)
    return value


def row_multiset(rows: Iterable, columns: list[str], places: int = 6) -> Counter:
    """Rows (mappings or sequences) as a multiset of canonical tuples over ``columns``."""
    out = Counter()
    for r in rows:
        if isinstance(r, dict):
            values = [r[c] for c in columns]
        elif hasattr(r, "asDict"):
            d = r.asDict(recursive=False)
            values = [d[c] for c in columns]
        else:
            values = list(r)
        out[tuple(canonical(v, places) for v in values)] += 1
    return out


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    """A short description of the rows that differ between two multisets."""
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {sum((expected - actual).values())} e.g. {missing}; extra {sum((actual - expected).values())} e.g. {extra}"
