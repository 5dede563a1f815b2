"""Validation, strict parsing and line reading of JSON-lines input (lines made up for tests)."""

from __future__ import annotations

import os

import pytest

from fleetmart.plans.ingest_jobs import read_json_lines

GOOD = '{"event":"update","on":"vehicle","at":"2024-01-01T00:55:00Z","organization_id":"o","data":{"id":"v","location":{"lat":59.1,"lng":8.9,"at":"2024-01-01T00:55:00Z"}}}'

CASES = [
    (GOOD, "ok", None),
    ("﻿" + GOOD, "ok", None),
    ('{"event": "register", "on": "vehicle", "at": "2024-01-01T00:55:00Z", "data": {"id": "v"}, "meta": {"sdk": "2.0.9"}}', "ok", None),
    ('{"event":"update","on":"vehicle","data":{"id":"v","location":null}}', "ok", None),
    ('{"event":"update","data":null}', "ok", None),
    ('{"event":"update","on":"vehicle","note":"Fahrt \\u00fcber Br\\u00fccke"}', "ok", None),
    ('{"event":"update","meta":{"seq":1,"seq":2},"note":"a","note":"b"}', "ok", None),
    ("\ufeff", "bad", "not_json"),
    ("", "blank", None),
    ("   \t", "blank", None),
    ('{"event":"update","on":"vehicl', "bad", "not_json"),
    ('{"event": update}', "bad", "not_json"),
    ('{"event":"update"} trailing', "bad", "not_json"),
    ('{"event":"a"}{"event":"b"}', "bad", "not_json"),
    ('{"event":"a"}]', "bad", "not_json"),
    ('{"event":"a"}}', "bad", "not_json"),
    ('{"event":"a"},{"event":"b"}', "bad", "not_json"),
    ("[]", "bad", "not_object"),
    ("null", "bad", "not_object"),
    ('{"event":"update","data":{"id":"v","location":{"lat":"59.1","lng":8.9}}}', "bad", "wrong_type"),
    ('{"event":5}', "bad", "wrong_type"),
    ('{"event":"update","data":"v-1"}', "bad", "wrong_type"),
    ('{"event":"update","data":{"location":[1,2]}}', "bad", "wrong_type"),
    ('{"event":"update","data":{"id":7}}', "bad", "wrong_type"),
]


def _lines(spark):
    rows = [("f.json", i + 1, line) for i, (line, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "key string, line_no bigint, line string")


def test_listed_files_are_read_past_broken_lines(spark, scratch):
    _lines(spark).write.parquet(os.path.join(scratch, "event_lines.parquet"))
    assert read_json_lines(spark, scratch, dest=os.path.join(scratch, "out")).count() == sum(1 for c in CASES if c[1] == "ok")
    bad = spark.read.parquet(os.path.join(scratch, "out", "quarantine")).collect()
    assert {(r.key, r.line_no, r.line) for r in bad} == {("f.json", i + 1, c[0]) for i, c in enumerate(CASES) if c[1] == "bad"}
    assert read_json_lines(spark, scratch, keys=[]).count() == 0
    with pytest.raises(Exception, match="malformed JSON line"):
        read_json_lines(spark, scratch, strict=True).collect()
