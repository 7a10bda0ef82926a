"""Plain-Python restatement of the parsing and cleaning rules, used as a check.

It works row by row with the standard ``json`` module, which accepts NaN and
Infinity tokens as the feeds send them, so it is independent of Spark's parser.
"""

from __future__ import annotations

import json
import math

ITEM_FIELDS = ["borehole_number", "instrument", "surface_level", "northing", "easting", "reading", "timestamp"]
TEXT_FIELDS = {"borehole_number", "instrument", "timestamp"}
DOUBLE_FIELDS = {"surface_level", "reading"}
INT_FIELDS = {"northing", "easting"}


def _typed(name, value):
    if value is None:
        return None
    if name in TEXT_FIELDS:
        if isinstance(value, str):
            return value
        if isinstance(value, bool):
            return None
        if isinstance(value, int):
            return str(value)
        return None
    if name in DOUBLE_FIELDS:
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return float(value)
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if -2**31 <= value < 2**31 else None


def parse(value: bytes | None):
    """(reason, envelope dict or None)."""
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    if text.strip() == "":
        return "blank", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    items = doc.get("items")
    if items is not None:
        if not isinstance(items, list) or any(not (e is None or isinstance(e, dict)) for e in items):
            return "bad_items", None
    return None, doc


def flatten(doc):
    out = []
    items = doc.get("items") or []
    for pos, item in enumerate(items):
        if item is None:
            out.append((pos, [None] * 7))
        else:
            out.append((pos, [_typed(f, item.get(f)) for f in ITEM_FIELDS]))
    return out


def drop_reason(vals):
    if all(v is None for v in vals):
        return "null_item"
    if any(v is None for v in vals):
        return "missing_field"
    if math.isnan(vals[2]) or math.isnan(vals[5]):
        return "nan_value"
    if vals[0] == "" or vals[1] == "" or vals[6] == "":
        return "empty_text"
    return None


def clean_rows(log_rows):
    """[(partition, offset, item_pos, timestamp, 7 values...)] of kept items."""
    out = []
    for r in log_rows:
        reason, doc = parse(r["value"])
        if reason:
            continue
        for pos, vals in flatten(doc):
            if drop_reason(vals) is None:
                out.append((r["partition"], r["offset"], pos, r["timestamp"], *vals))
    return out


def fold(rows):
    """Left midpoint fold of [(bh, inst, sl, n, e, rd, ts)] in the given order."""
    x = list(rows[0])
    for y in rows[1:]:
        x[2] = (x[2] + y[2]) / 2
        s = x[3] + y[3]
        x[3] = -((-s) // 2) if s < 0 else s // 2
        s = x[4] + y[4]
        x[4] = -((-s) // 2) if s < 0 else s // 2
        x[5] = (x[5] + y[5]) / 2
        x[6] = y[6]
    return tuple(x)


# Reading times -------------------------------------------------------------

import re
from datetime import datetime, timezone

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$")
UTC = timezone.utc


def parse_t(ts):
    if ts is None or not ISO.match(ts):
        return None
    text = ts.replace("Z", "+00:00")
    m = re.match(r"^(.*T\d\d:\d\d:\d\d)(\.\d+)?([+-]\d\d:\d\d)$", text)
    frac = (m.group(2) or ".")[1:7].ljust(6, "0") if m.group(2) else "000000"
    try:
        dt = datetime.fromisoformat(m.group(1) + "." + frac + m.group(3))
    except ValueError:
        return None
    return dt.astimezone(UTC)


def distinct_rows(clean):
    """{7-tuple: (copies, first_timestamp)} from clean rows."""
    out = {}
    for r in clean:
        key = tuple(r[4:11])
        c, f = out.get(key, (0, None))
        out[key] = (c + 1, r[3] if f is None or r[3] < f else f)
    return out


def timed(rows7):
    """[(7-tuple, t)] for rows whose ts parses."""
    res = []
    for k in rows7:
        t = parse_t(k[6])
        if t is not None:
            res.append((k, t))
    return res
