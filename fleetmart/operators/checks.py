"""Declarative data checks on warehouse tables.

A check passes when it finds nothing. Each check is a DataFrame of its
failures, so all checks of a run form one plan and one report; a failing
check never stops the others. Aggregations are partial (map-side) so a hot
value costs one counter per task, not one row per occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ENTITY_TYPES, EVENT_TYPES


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once: ``value`` (as text), ``occurrences``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.col("_v").cast("string").alias("value"), "occurrences")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the NULL count of each column, from a single aggregation."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Values outside ``values`` with their row counts; NULL passes, case matters."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_row_count_equal(df: DataFrame, other: DataFrame) -> DataFrame:
    """One row with both counts (``table_rows``, ``compared_rows``) and ``passed``."""
    both = df.select(F.lit(True).alias("_left")).unionByName(other.select(F.lit(False).alias("_left")))
    counts = both.agg(
        F.count_if(F.col("_left")).alias("table_rows"),
        F.count_if(~F.col("_left")).alias("compared_rows"),
    )
    return counts.withColumn("passed", F.col("table_rows") == F.col("compared_rows"))


@dataclass
class Declarations:
    """Checks declared per table: unique and not-null columns, accepted values, row counts."""

    unique: dict[str, list[str]] = field(default_factory=dict)
    not_null: dict[str, list[str]] = field(default_factory=dict)
    accepted: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    equal_rowcount: list[tuple[str, str]] = field(default_factory=list)


# The 27 checks declared on the warehouse.
WAREHOUSE_CHECKS = Declarations(
    unique={
        "dim_entity": ["entity_id"],
        "dim_date": ["date_id"],
        "dim_location": ["location_id"],
        "dim_organization": ["organization_id"],
        "fct_event": ["event_id"],
    },
    not_null={
        "dim_entity": ["entity_id", "entity_type"],
        "dim_date": [
            "date_id", "date_day", "year", "year_month", "month", "day",
            "month_name", "day_of_week", "is_weekend",
        ],
        "dim_location": ["location_id"],
        "dim_organization": ["organization_id"],
        "fct_event": ["event_id", "entity_id", "updated_at", "location_id", "event_type"],
    },
    accepted={
        "dim_entity": {"entity_type": ENTITY_TYPES},
        "fct_event": {"event_type": EVENT_TYPES},
    },
    equal_rowcount=[("staging", "raw_data"), ("fct_event", "staging")],
)


def unique_report(tables: dict[str, DataFrame], decl: Declarations = WAREHOUSE_CHECKS) -> DataFrame:
    """Every repeated non-NULL value of each declared unique column."""
    parts = [
        check_unique(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences"
        )
        for t, cols in decl.unique.items()
        for c in cols
    ]
    return _union(parts)


def not_null_report(tables: dict[str, DataFrame], decl: Declarations = WAREHOUSE_CHECKS) -> DataFrame:
    """One row per not-null declaration: NULL rows and whether it passes."""
    parts = []
    for t, cols in decl.not_null.items():
        counts = null_counts(tables[t], cols)
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
            ).alias("_c")
        )
        parts.append(
            stacked.select(
                F.lit(t).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("_c.null_rows").cast("bigint").alias("null_rows"),
                (F.col("_c.null_rows") == 0).alias("passed"),
            )
        )
    return _union(parts)


def accepted_values_report(tables: dict[str, DataFrame], decl: Declarations = WAREHOUSE_CHECKS) -> DataFrame:
    """Every value outside its accepted list, with its row count."""
    parts = [
        check_accepted_values(tables[t], c, values).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows"
        )
        for t, spec in decl.accepted.items()
        for c, values in spec.items()
    ]
    return _union(parts)


def row_count_report(tables: dict[str, DataFrame], decl: Declarations = WAREHOUSE_CHECKS) -> DataFrame:
    """One row per row-count declaration: both counts and whether they match."""
    parts = [
        check_row_count_equal(tables[t], tables[o]).select(
            F.lit(t).alias("table_name"),
            F.lit(o).alias("compared_to"),
            "table_rows",
            "compared_rows",
            "passed",
        )
        for t, o in decl.equal_rowcount
    ]
    return _union(parts)


def run_checks(tables: dict[str, DataFrame], decl: Declarations = WAREHOUSE_CHECKS) -> DataFrame:
    """All declared checks as ``(table_name, column_name, check, failures, passed)``.

    failures: repeated distinct values (unique), NULL rows (not_null),
    distinct values outside the list (accepted_values), 1 if the counts
    differ (equal_rowcount, whose column_name is NULL).
    """
    parts = []
    for t, cols in decl.unique.items():
        for c in cols:
            parts.append(
                check_unique(tables[t], c)
                .agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                        F.lit("unique").alias("check"), "failures")
            )
    nn = not_null_report(tables, decl)
    parts.append(
        nn.select("table_name", "column_name", F.lit("not_null").alias("check"),
                  F.col("null_rows").alias("failures"))
    )
    for t, spec in decl.accepted.items():
        for c, values in spec.items():
            parts.append(
                check_accepted_values(tables[t], c, values)
                .agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                        F.lit("accepted_values").alias("check"), "failures")
            )
    rc = row_count_report(tables, decl)
    parts.append(
        rc.select("table_name", F.lit(None).cast("string").alias("column_name"),
                  F.lit("equal_rowcount").alias("check"),
                  F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("failures"))
    )
    report = _union(parts)
    return report.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_rows(df: DataFrame, table: str = "fct_event", decl: Declarations = WAREHOUSE_CHECKS) -> DataFrame:
    """Judge every row of a table by the checks declared for it, in one pass.

    Returns the distinct rows with ``copies`` (how often each occurs) and
    ``failed_checks``, names such as ``not_null(updated_at)``. Rows that pass all
    others but share the value of a unique column are ordered by their columns; the
    first stays, and the rest fail ``unique``. So the rows without a failed check
    satisfy every declaration. Rows are spread by the first unique column, which
    serves the search for equal rows as well.
    """
    null = [F.when(F.col(c).isNull(), f"not_null({c})") for c in decl.not_null.get(table, [])]
    odd = [F.when(~F.col(c).isin(values), f"accepted_values({c})") for c, values in decl.accepted.get(table, {}).items()]
    failed = F.filter(F.array(*null, *odd), lambda name: name.isNotNull()) if null or odd else F.array().cast("array<string>")
    spread = df.repartition(*decl.unique.get(table, [])[:1] or df.columns)
    rows = spread.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("failed_checks", failed)
    for c in decl.unique.get(table, []):
        passes = F.size("failed_checks") == 0
        place = F.row_number().over(Window.partitionBy(c, passes).orderBy(*[F.desc_nulls_last(x) for x in df.columns]))
        rows = rows.withColumn("_place", place)
        repeats = passes & F.col(c).isNotNull() & (F.col("_place") > 1)
        rows = rows.withColumn("failed_checks", F.when(repeats, F.array(F.lit(f"unique({c})"))).otherwise(F.col("failed_checks"))).drop("_place")
    return rows
