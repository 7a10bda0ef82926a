"""Small inputs built by the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from strata.schemas import TOPIC_SCHEMA

BASE = datetime(2025, 3, 1, tzinfo=timezone.utc)


def item(bh="BH-4493", inst="water_standpipe", sl=79.45, n=5815854, e=323112, rd=77.66,
         ts="2022-05-02T08:06:42.882Z", **extra):
    d = {"borehole_number": bh, "instrument": inst, "surface_level": sl, "northing": n, "easting": e,
         "reading": rd, "timestamp": ts}
    d.update(extra)
    return d


def envelope(items, instruments=134, units="water level (m)", timezone="UTC") -> str:
    return json.dumps({"instruments": instruments, "units": units, "timezone": timezone, "items": items})


def log_frame(spark, values, start=BASE, step_seconds=1, partition=0):
    """A log with Kafka's columns; ``values`` are str, bytes or None, one message each."""
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((None, None if raw is None else bytearray(raw), "monitoring", partition, i,
                     start + timedelta(seconds=i * step_seconds), 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
