"""Row comparison helpers: keyed rows, floats within 1e-9 relative, NaN equal to NaN."""

from __future__ import annotations

import math
from datetime import datetime, timezone


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, datetime):
        return (v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v).astimezone(timezone.utc)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if a == b:
            return True
        if math.isinf(a) or math.isinf(b):
            return False
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def diff_keyed(got, exp, key_len: int) -> list[str]:
    """Problems found comparing two row lists keyed by their first ``key_len`` values."""
    g = {tuple(norm(x) for x in r[:key_len]): [norm(x) for x in r[key_len:]] for r in got}
    e = {tuple(norm(x) for x in r[:key_len]): [norm(x) for x in r[key_len:]] for r in exp}
    problems = []
    if len(g) != len(got):
        problems.append(f"{len(got) - len(g)} repeated keys in result")
    if len(e) != len(exp):
        problems.append(f"{len(exp) - len(e)} repeated keys in expectation")
    missing, extra = set(e) - set(g), set(g) - set(e)
    if missing:
        problems.append(f"missing {len(missing)}: {sorted(missing, key=str)[:2]}")
    if extra:
        problems.append(f"extra {len(extra)}: {sorted(extra, key=str)[:2]}")
    for k in set(g) & set(e):
        if len(g[k]) != len(e[k]) or not all(close(a, b) for a, b in zip(g[k], e[k])):
            problems.append(f"values differ at {k}: {g[k]} != {e[k]}")
            break
    return problems
