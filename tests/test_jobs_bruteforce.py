"""Every job over the service's tables against its plain-Python restatement.

Runs on the sf0.01 tables and on the small ``odd`` copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import json

import pytest
from expected import Expected
from strata.plans import history as PH


def _decode_message(row):
    doc = json.loads(row[1])
    values = tuple(float(doc[k]) if k in ("surfaceLevel", "reading") else doc[k]
                   for k in ("boreholeNumber", "instrument", "surfaceLevel", "northing", "easting", "reading", "ts"))
    return (row[0], *values)


def _same(row):
    return tuple(row)


def _drop_id(row):
    return tuple(row)[1:]

_EXPECTED: dict[str, Expected] = {}


def _expected(root: str) -> Expected:
    if root not in _EXPECTED:
        _EXPECTED[root] = Expected(root)
    return _EXPECTED[root]


def test_history_json_export_round_trips(spark, sf001):
    import math

    import pyarrow.parquet as pq
    rows = {r["id"]: r for r in pq.read_table(f"{sf001}/record_history.parquet").to_pylist()}
    got = PH.history_json_export(spark, sf001).collect()
    assert len(got) == len(rows)
    for pk, text in got:
        doc = json.loads(text)
        assert set(doc) == {"model", "pk", "fields"} and doc["model"] == "dashboard.record" and doc["pk"] == pk
        for k, v in doc["fields"].items():
            want = rows[pk][k]
            assert v == want or (isinstance(v, float) and math.isnan(v) and math.isnan(want))


def test_partitioned_export_keeps_empty_instruments(spark, tmp_path):
    rows = [(1, "B", "", None), (2, "B", None, None), (3, "B", "piezometer", "2025-03-01T00:00:00Z")]
    table = spark.createDataFrame(rows, "id long, boreholenumber string, instrument string, ts string")
    table.selectExpr("id", "boreholenumber", "instrument", "1.0D AS surfacelevel", "1L AS northing", "1L AS easting",
                     "2.0D AS reading", "ts").write.parquet(f"{tmp_path}/record_history.parquet")
    got = PH.history_partitioned_export(spark, str(tmp_path)).collect()
    assert {(r.id, r.instrument) for r in got} == {(1, ""), (2, None), (3, "piezometer")}
