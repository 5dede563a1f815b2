"""Source listings, load windows, raw-zone copies, recent-file reads and retention."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetmart.plans import ingest_jobs
from fleetmart.sources import files

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=UTC)
LINE = '{"event":"update","on":"vehicle","at":"2024-01-01T11:00:00Z","organization_id":"o","data":{"id":"v"}}'


def _write(root, key, body, when):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(body)
    ts = when.timestamp()
    os.utime(path, (ts, ts))


def _bucket(root):
    spec = {
        "d/old.json": dt.datetime(2024, 1, 1, 10, 59, 59, tzinfo=UTC),
        "d/lo.json": dt.datetime(2024, 1, 1, 11, 0, 0, tzinfo=UTC),
        "d/extra.txt": dt.datetime(2024, 1, 1, 11, 30, 0, tzinfo=UTC),
        "d/hi.json": dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=UTC),
        "d/future.json": dt.datetime(2024, 1, 1, 12, 0, 1, tzinfo=UTC),
    }
    for key, when in spec.items():
        _write(root, key, LINE + "\n", when)
    return spec


def _listing(spark, spec):
    return spark.createDataFrame(
        [(k, v.astimezone(UTC).replace(tzinfo=None), 10) for k, v in spec.items()]
        + [("d/", dt.datetime(2024, 1, 1, 11, 0), 0), ("d/x.JSON", dt.datetime(2024, 1, 1, 11, 0), 5),
           ("d/y.json.tmp", dt.datetime(2024, 1, 1, 11, 0), 5), ("d/_SUCCESS", dt.datetime(2024, 1, 1, 11, 0), 0)],
        "key string, modified_at timestamp, size bigint",
    )


def test_window_bounds_are_inclusive(spark, scratch):
    listing = _listing(spark, _bucket(scratch))
    keys = {r.key for r in files.filter_modified_window(files.list_source_files(listing), NOW).collect()}
    assert keys == {"d/lo.json", "d/hi.json"}


def test_first_load_takes_every_json_file(spark, scratch):
    listing = _listing(spark, _bucket(scratch))
    empty = spark.createDataFrame([], files.COPIED)
    first = files.select_load_batch(listing, empty, NOW).collect()
    assert {r.key for r in first} == {"d/old.json", "d/lo.json", "d/hi.json", "d/future.json"}
    assert all(r.first_load for r in first)
    landed = spark.createDataFrame([("d/old.json", 1, NOW.replace(tzinfo=None), NOW.replace(tzinfo=None))], files.COPIED)
    later = files.select_load_batch(listing, landed, NOW).collect()
    assert {r.key for r in later} == {"d/lo.json", "d/hi.json"}
    assert not any(r.first_load for r in later)


def test_copy_is_byte_exact_and_repeatable(spark, scratch):
    src = os.path.join(scratch, "src")
    spec = _bucket(src)
    _write(src, "d/odd.json", "﻿" + LINE + "\r\n\n", NOW)
    dest = os.path.join(scratch, "lake")
    listing = files.list_source_files(_listing(spark, spec)).union(
        spark.createDataFrame([("d/odd.json", NOW.replace(tzinfo=None), 1), ("d/gone.json", NOW.replace(tzinfo=None), 1)],
                              "key string, modified_at timestamp, size bigint"))
    for _ in range(2):
        copied = {r.key: r.size for r in files.land_raw_files(listing, src, dest).collect()}
    assert "d/gone.json" not in copied
    assert set(copied) == {"d/old.json", "d/lo.json", "d/hi.json", "d/future.json", "d/odd.json"}
    for key, size in copied.items():
        with open(os.path.join(src, key), "rb") as a, open(os.path.join(dest, key), "rb") as b:
            data = a.read()
            assert data == b.read()
            assert size == len(data)
    leftovers = [n for _, _, names in os.walk(dest) for n in names if n.endswith(".tmp")]
    assert leftovers == []


def test_failed_copy_fails_the_job(spark, scratch):
    src = os.path.join(scratch, "src")
    _write(src, "d/a.json", LINE, NOW)
    blocker = os.path.join(scratch, "lake")
    with open(blocker, "w") as fh:
        fh.write("a file where the raw zone should be")
    listing = spark.createDataFrame([("d/a.json", NOW.replace(tzinfo=None), 1)], "key string, modified_at timestamp, size bigint")
    with pytest.raises(Exception):
        files.land_raw_files(listing, src, blocker).collect()


def test_list_files_keys_relative_to_root(spark, scratch):
    spec = _bucket(scratch)
    got = {r.key: r.modified_at for r in files.list_files(spark, scratch).collect()}
    assert set(got) == {k for k in spec if k.endswith(".json")}
    assert got["d/lo.json"] == dt.datetime(2024, 1, 1, 11, 0, 0)


def test_every_name_is_listed_and_read(spark, scratch):
    names = ["_a.json", "d/.b.json", "_d/c d%20.json", "d/e/empty.json", "x.csv"]
    for name in names:
        _write(scratch, name, "" if "empty" in name else LINE, NOW)
    listed = {r.key: r.size for r in files.list_files(spark, scratch).collect()}
    assert listed == {n: 0 if "empty" in n else len(LINE) for n in names[:4]}
    assert ingest_jobs.read_recent_json(spark, scratch, NOW).count() == 4
    assert files.list_files(spark, os.path.join(scratch, "d", "e"), suffix=".txt").count() == 0


def test_recent_read_has_no_suffix_test(spark, scratch):
    _bucket(scratch)
    since = dt.datetime(2024, 1, 1, 11, 0, 0, tzinfo=UTC)
    rows = ingest_jobs.read_recent_json(spark, scratch, since).collect()
    assert len(rows) == 4


def test_recent_read_quarantines_broken_lines(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write(root, "a.json", LINE + "\n{broken\n", NOW)  # made up for the test
    assert ingest_jobs.read_recent_json(spark, root, NOW, dest=out).count() == 1
    assert [(r.key, r.line_no, r.line) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [("a.json", 2, "{broken")]
    with pytest.raises(Exception, match="malformed JSON line"):
        ingest_jobs.read_recent_json(spark, root, NOW, strict=True).collect()


def test_expire_deletes_only_when_asked(spark, scratch):
    zone = os.path.join(scratch, "raw")
    _write(zone, "a.json", LINE, NOW)
    _write(zone, "b.json", LINE, NOW)
    landed = spark.createDataFrame(
        [("a.json", 1, dt.datetime(2023, 11, 1), dt.datetime(2023, 11, 1)),
         ("a.json", 3, dt.datetime(2023, 12, 20), dt.datetime(2023, 11, 20)),
         ("b.json", 2, dt.datetime(2023, 12, 30), dt.datetime(2023, 12, 30))],
        "key string, size long, source_modified_at timestamp, landed_at timestamp",
    )
    expired = files.expired_files(landed, NOW, days=30).collect()
    assert [(r.key, r.size) for r in expired] == [("a.json", 3)]
    assert os.path.exists(os.path.join(zone, "a.json"))
    deleted = files.delete_files(files.expired_files(landed, NOW, days=30), zone).collect()
    assert [r.key for r in deleted] == ["a.json"]
    assert not os.path.exists(os.path.join(zone, "a.json"))
    assert os.path.exists(os.path.join(zone, "b.json"))


def test_ingest_batch_appends_and_quarantines(spark, scratch):
    src = os.path.join(scratch, "src")
    # a made-up device file with one broken line
    _write(src, "d/lo.json", LINE + "\n" + '{"event":"up' + "\n\n" + LINE + "\n", dt.datetime(2024, 1, 1, 11, 0, tzinfo=UTC))
    _write(src, "d/old.json", LINE + "\n", dt.datetime(2024, 1, 1, 9, 0, tzinfo=UTC))
    listing = files.list_files(spark, src)
    lake = os.path.join(scratch, "lake")
    rows = ingest_jobs.ingest_batch(spark, listing, src, lake, NOW).collect()
    assert len(rows) == 3
    # a later run takes only the file modified within the hour, again
    again = ingest_jobs.ingest_batch(spark, listing, src, lake, NOW).collect()
    assert len(again) == 2
    lk = ingest_jobs.Lake(lake)
    assert spark.read.parquet(lk.raw_table).count() == 5
    q = spark.read.parquet(lk.quarantine).collect()
    assert [(r.key, r.line_no, r.reason) for r in q] == [("d/lo.json", 2, "not_json")] * 2
    assert spark.read.parquet(lk.landed_log).count() == 3


def test_copy_accepts_file_uris(spark, scratch):
    src = os.path.join(scratch, "src")
    _write(src, "d/a.json", LINE + "\n", NOW)
    listing = files.list_files(spark, src)
    dest = "file:" + os.path.join(scratch, "lake")
    copied = files.land_raw_files(listing, "file://" + src, dest).collect()
    assert [r.key for r in copied] == ["d/a.json"]
    with open(os.path.join(scratch, "lake", "d", "a.json")) as fh:
        assert fh.read() == LINE + "\n"
