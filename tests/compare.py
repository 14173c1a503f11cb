"""Order-insensitive comparison of result rows with a float tolerance."""

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def same_rows(got, expected, rel=1e-9):
    """True when both row collections hold the same rows, floats within ``rel``."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    return len(g) == len(e) and all(len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
                                    for a, b in zip(g, e))
