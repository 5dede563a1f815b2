"""Repairing and cleaning the fact: no row is lost, repeated or invented."""

from __future__ import annotations

from collections import Counter

import pytest
from fleetmart.operators.checks import Declarations, check_accepted_values, check_not_null, check_unique, route_rows
from fleetmart.schemas import FACT_COLUMNS


def _bag(df):
    return Counter(map(tuple, df.select(*FACT_COLUMNS).collect()))


def test_rows_that_are_kept_pass_their_declared_checks(spark):
    decl = Declarations(unique={"t": ["a"]}, not_null={"t": ["b"]}, accepted={"t": {"c": ["yes"]}})
    df = spark.createDataFrame([(1, 1, "yes"), (1, 1, "yes"), (1, 2, "yes"), (1, None, "no"), (2, 3, None), (None, 4, "yes"), (None, 5, "yes")], "a int, b int, c string")
    routed = route_rows(df, "t", decl)
    kept = routed.where("size(failed_checks) = 0").select("a", "b", "c")
    assert {tuple(r) for r in kept.collect()} == {(1, 2, "yes"), (2, 3, None), (None, 4, "yes"), (None, 5, "yes")}
    assert check_unique(kept, "a").isEmpty() and check_not_null(kept, "b").isEmpty() and check_accepted_values(kept, "c", ["yes"]).isEmpty()
    failed = {(r.a, r.b): (r.copies, r.failed_checks) for r in routed.where("size(failed_checks) > 0").collect()}
    assert failed == {(1, 1): (2, ["unique(a)"]), (1, None): (1, ["not_null(b)", "accepted_values(c)"])}
