"""Files of different shapes read with their own schemas. All lines are made up for the tests."""

from __future__ import annotations

import os

from fleetmart.plans.ingest_jobs import infer_and_union_files
from fleetmart.sources.inferred import column_types, read_with_own_schemas


def _read(spark, files):
    return read_with_own_schemas(spark.createDataFrame([(key, line) for key, lines in files.items() for line in lines], "key string, line string"))


def test_each_file_keeps_its_own_types(spark):
    df = _read(spark, {
        "a": ['{"event":"x","v":1.50,"n":1,"data":{"id":"q","location":{"lat":1}}}', '{"event":"y","v":2}'],
        "b": ['{"event":"z","v":"1.50","n":2.5,"data":{"id":7,"extra":[1,2]}}'],
        "c": ["not json", "", "[1]", '{"v":{"deep":true}}'],
        "d": ["{}"],
    })
    types = dict(df.dtypes)
    assert (types["v"], types["n"], types["id"], types["location.lat"]) == ("string", "double", "string", "bigint")
    rows = df.collect()
    assert sorted(r.v for r in rows if r.v) == ["1.5", "1.50", "2.0", '{"deep":true}']
    assert sorted(r.n for r in rows if r.n) == [1.0, 2.5] and sorted(r.id for r in rows if r.id) == ["7", "q"]
    assert sorted(r._corrupt_record for r in rows if r._corrupt_record) == ["[1]", "not json"] and len(rows) == 7


def test_equal_rows_stay_and_no_lines_give_no_rows(spark):
    assert _read(spark, {"a": ['{"v":1}'] * 3, "b": ['{"v":1}']}).count() == 4
    assert _read(spark, {}).count() == 0
    assert _read(spark, {"a": ["oops"]}).columns == ["_corrupt_record"]


def test_odd_names_and_empty_values_have_a_type():
    schema = column_types("OBJECT<`OBJECT<>`: VOID, `a``b`: OBJECT<>, VOID: DECIMAL(21,0), c: ARRAY<VARIANT>, on: OBJECT<d: DECIMAL(3,1)>>")
    assert [(f.name, f.dataType.simpleString()) for f in schema] == [
        ("OBJECT<>", "string"), ("a`b", "string"), ("VOID", "decimal(21,0)"), ("c", "array<string>"), ("on", "struct<d:double>")]


def test_files_of_a_folder(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, body in {"a.json": '{"event":"x","data":{"id":"1","location":{"lat":2.5}}}\n', "_b.txt": '{"event":"y","note":1}\r\n\n', "c": ""}.items():
        with open(f"{scratch}/in/{name}", "w") as out:
            out.write(body)
    df = infer_and_union_files(spark, scratch)
    assert {"event", "id", "location_lat", "note"} <= set(df.columns)
    assert sorted(r.event for r in df.collect()) == ["x", "y"]
