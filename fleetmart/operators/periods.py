"""Operating periods and the interval join of positions to periods.

No column links a vehicle to a period: a position belongs to a period of its
organization when its time lies within the period's bounds. Joining on the
organization alone would pair every position with every period of its
organization, and a few organizations hold almost half of all rows. The
join here is an equi-join on ``(organization_id, day)`` against periods
exploded into the days they cover, plus the range predicate; each position
meets only the periods of its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import NULL_PAIR_KEY
from .steps import PREVIOUS, with_previous


def fact_positions(fact_with_coordinates: DataFrame) -> DataFrame:
    """Fact rows whose location pair has both coordinates, as positions."""
    return fact_with_coordinates.where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull()
    ).select(
        F.col("entity_id").alias("vehicle_id"),
        "organization_id",
        "updated_at",
        "lat",
        "lng",
    )


def positions_from_locations(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Positions of a stored fact: its rows resolved through the location dimension.

    Every event without a position carries the (NULL, NULL) pair's key, the
    one hot key of this join; those rows are removed before the shuffle
    instead of being sent to one task to find no match.
    """
    rows = fact.where(F.col("location_id").isNotNull() & (F.col("location_id") != F.lit(NULL_PAIR_KEY)))
    locs = dim_location.where(F.col("location_lat").isNotNull() & F.col("location_lng").isNotNull())
    return rows.join(locs, "location_id", "inner").select(
        F.col("entity_id").alias("vehicle_id"),
        "organization_id",
        "updated_at",
        F.col("location_lat").alias("lat"),
        F.col("location_lng").alias("lng"),
    )


def operating_periods(fact: DataFrame) -> DataFrame:
    """Each period's current bounds and organization from its history.

    A period is an entity id with rows carrying both bounds; its latest such
    row by ``updated_at`` wins (NULL earliest; ties: larger finish, then
    larger start). Reversed bounds are kept. One partial aggregation.
    """
    latest = F.max(
        F.struct(
            F.col("updated_at"),
            F.col("operating_period_finish").alias("finish"),
            F.col("operating_period_start").alias("start"),
            F.col("organization_id"),
        )
    )
    return (
        fact.where(
            F.col("entity_id").isNotNull()
            & F.col("operating_period_start").isNotNull()
            & F.col("operating_period_finish").isNotNull()
        )
        .groupBy("entity_id")
        .agg(latest.alias("_p"))
        .select(
            F.col("entity_id").alias("period_id"),
            F.col("_p.organization_id").alias("organization_id"),
            F.col("_p.start").alias("period_start"),
            F.col("_p.finish").alias("period_finish"),
            F.col("_p.updated_at").alias("updated_at"),
        )
    )


def period_days(periods: DataFrame) -> DataFrame:
    """Periods with non-NULL organization and ``start <= finish``, one row per UTC day covered."""
    return periods.where(
        F.col("organization_id").isNotNull()
        & (F.col("period_start") <= F.col("period_finish"))
    ).select(
        "period_id",
        "organization_id",
        "period_start",
        "period_finish",
        F.explode(
            F.sequence(F.to_date("period_start"), F.to_date("period_finish"), F.expr("INTERVAL 1 DAY"))
        ).alias("day"),
    )


def positions_in_period(positions: DataFrame, periods: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Pair each position with every period of its organization containing its time.

    Both bounds are inclusive. A position in two periods gives two rows, one
    in none gives none, repeated positions repeat. ``days`` may pass the
    already exploded (and size-checked) periods. Previous positions, when
    known, are kept where they lie in the period too.
    """
    days = days if days is not None else period_days(periods)
    pos = positions.where(F.col("organization_id").isNotNull() & F.col("updated_at").isNotNull())
    pos = pos.withColumn("day", F.to_date("updated_at"))
    joined = pos.join(days, ["organization_id", "day"], "inner").where(
        (F.col("period_start") <= F.col("updated_at")) & (F.col("updated_at") <= F.col("period_finish"))
    )
    known = [F.when(F.col("prev_at") >= F.col("period_start"), F.col(c)).alias(c) for c in PREVIOUS if c in positions.columns]
    return joined.select("period_id", "vehicle_id", "organization_id", "updated_at", "lat", "lng", *known)


def steps_in_period(positions: DataFrame, periods: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """``positions_in_period``, each with the vehicle's previous position in the period.

    A period holds an unbroken stretch of each vehicle's track in its organization.
    So tracks are put in order once, before a position is repeated for each of its
    periods, and only the step into a period is left out.
    """
    timed = positions.where(F.col("organization_id").isNotNull() & F.col("updated_at").isNotNull())
    return positions_in_period(with_previous(timed, ["organization_id", "vehicle_id"]), periods, days=days)


def positions_outside_periods(positions: DataFrame, periods: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per organization and UTC day: positions, those in no period, and their share."""
    days = days if days is not None else period_days(periods)
    pos = positions.where(F.col("updated_at").isNotNull()).withColumn("day", F.to_date("updated_at"))
    inside = pos.alias("p").join(
        days.alias("d"),
        (F.col("p.organization_id") == F.col("d.organization_id"))
        & (F.col("p.day") == F.col("d.day"))
        & (F.col("d.period_start") <= F.col("p.updated_at"))
        & (F.col("p.updated_at") <= F.col("d.period_finish")),
        "left_semi",
    )
    total = pos.groupBy("organization_id", "day").agg(F.count(F.lit(1)).alias("positions"))
    within = inside.groupBy("organization_id", "day").agg(F.count(F.lit(1)).alias("_inside"))
    out = total.join(within, ["organization_id", "day"], "left")
    outside = F.col("positions") - F.coalesce(F.col("_inside"), F.lit(0))
    return out.select(
        "organization_id",
        "day",
        "positions",
        outside.alias("outside_positions"),
        (outside / F.col("positions")).alias("outside_share"),
    )


def invalid_periods(staged: DataFrame) -> DataFrame:
    """Operating-period events with a missing start, missing finish or reversed bounds."""
    start, finish = F.col("operating_period_start"), F.col("operating_period_finish")
    reason = (
        F.when(start.isNull(), "no_start")
        .when(finish.isNull(), "no_finish")
        .when(finish < start, "finish_before_start")
    )
    return (
        staged.where(F.col("entity_type") == "operating_period")
        .select(
            F.col("entity_id").alias("period_id"),
            "updated_at",
            "event_type",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def overlapping_periods(periods: DataFrame) -> DataFrame:
    """Pairs of periods of one organization whose closed ranges intersect.

    Candidates meet on ``(organization_id, day)`` of the days both cover; a
    pair is emitted only on the day its overlap starts, so each pair appears
    once without a de-duplicating shuffle and no organization-wide pairing
    happens.
    """
    days = period_days(periods)
    a = days.alias("a")
    b = days.alias("b")
    joined = a.join(
        b,
        (F.col("a.organization_id") == F.col("b.organization_id"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.period_id") < F.col("b.period_id")),
        "inner",
    )
    overlap_start = F.greatest(F.col("a.period_start"), F.col("b.period_start"))
    overlap_end = F.least(F.col("a.period_finish"), F.col("b.period_finish"))
    return joined.where(
        (overlap_start <= overlap_end) & (F.col("a.day") == F.to_date(overlap_start))
    ).select(
        F.col("a.organization_id").alias("organization_id"),
        F.col("a.period_id").alias("period_a"),
        F.col("b.period_id").alias("period_b"),
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
    )


def operating_period_history(fact: DataFrame) -> DataFrame:
    """Every version of each period's organization and bounds, with the time it was valid.

    Of a period's rows at one time only the one that ``operating_periods`` would
    choose counts. A version starts where organization or bounds differ from the
    row before; going back to earlier values starts one too. Rows without a
    change are dropped within each month first, so a period that repeats its
    values in very many events leaves few rows to order as a whole.
    """
    state = F.struct(F.col("operating_period_finish").alias("finish"), F.col("operating_period_start").alias("start"), "organization_id")
    bounded = F.col("operating_period_start").isNotNull() & F.col("operating_period_finish").isNotNull()
    rows = fact.where(F.col("entity_id").isNotNull() & bounded).groupBy("entity_id", "updated_at").agg(F.max(state).alias("state"))

    def changes(df: DataFrame, *parts: str) -> DataFrame:
        before = F.lag("state").over(Window.partitionBy("entity_id", *parts).orderBy(F.asc_nulls_first("updated_at")))
        return df.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")

    versions = changes(changes(rows.withColumn("month", F.trunc("updated_at", "month")), "month"))
    in_order = Window.partitionBy("entity_id").orderBy(F.asc_nulls_first("updated_at"))
    return versions.select(
        F.col("entity_id").alias("period_id"),
        F.row_number().over(in_order).cast("bigint").alias("version"),
        F.col("state.organization_id").alias("organization_id"),
        F.col("state.start").alias("period_start"),
        F.col("state.finish").alias("period_finish"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(in_order).alias("valid_to"),
    )


def period_service_gaps(pairs: DataFrame, periods: DataFrame, gap_seconds: float = 600.0) -> DataFrame:
    """Stretches of a period, longer than ``gap_seconds``, in which no vehicle reported a position.

    ``pairs`` are the positions of ``positions_in_period``. They are first reduced
    to the first and last time in each slot as long as the gap: two times in one
    slot are never farther apart, so every longer silence lies between slots. A
    period then has one row per slot, however many positions it holds.
    """
    width = max(1, round(gap_seconds * 1_000_000))
    at = F.unix_micros("updated_at")
    slots = pairs.groupBy("period_id", (at - F.pmod(at, F.lit(width))).alias("slot")).agg(F.min(at).alias("t0"), F.max(at).alias("t1"))
    whole = periods.where(F.col("organization_id").isNotNull() & (F.col("period_start") <= F.col("period_finish")))
    ends = F.explode(F.array(F.unix_micros("period_start"), F.unix_micros("period_finish")))
    bounds = whole.select("period_id", ends.alias("t0")).withColumn("t1", F.col("t0"))
    in_order = Window.partitionBy("period_id").orderBy("t0", "t1")
    silences = slots.select("period_id", "t0", "t1").unionByName(bounds).withColumn("since", F.lag("t1").over(in_order))
    silences = silences.where(F.col("t0") - F.col("since") > round(gap_seconds * 1_000_000))
    return silences.join(whole.select("period_id", "organization_id"), "period_id").select(
        "period_id",
        "organization_id",
        F.timestamp_micros("since").alias("gap_start"),
        F.timestamp_micros("t0").alias("gap_end"),
        ((F.col("t0") - F.col("since")) / F.lit(60_000_000.0)).alias("minutes"),
    )
