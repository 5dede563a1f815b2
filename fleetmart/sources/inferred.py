"""JSON lines read with the schema of their own file."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType, StringType, StructField, StructType

from ..operators.flatten import flatten_payload, union_batches
from ..session import run_folder
from .jsonlines import BOM

#: Lines that are no JSON object keep their text in this column.
CORRUPT = "_corrupt_record"

#: Quoted names, which stay as they are, and the type names that tables know by another name.
_TYPES = re.compile(r"`(?:[^`]|``)*`|OBJECT<>|OBJECT(?=<)|(?:VOID|VARIANT)(?=[,>])|DECIMAL\(\d+,(\d+)\)")


def column_types(inferred: str | None) -> StructType:
    """The table schema for a schema inferred from JSON values.

    Decimal fractions are doubles. A field without values, with values of
    several types or with empty objects alone is text.
    """
    def named(m: re.Match) -> str:
        if m[0][0] == "`" or m[1] == "0":
            return m[0]
        return "STRUCT" if m[0] == "OBJECT" else "DOUBLE" if m[1] else "STRING"

    if inferred is None or inferred == "OBJECT<>":
        return StructType()
    return StructType.fromDDL(f"v {_TYPES.sub(named, inferred)}")["v"].dataType


def _agree(a: DataType, b: DataType) -> bool:
    """Whether a union can hold values of both types without turning them into text."""
    if isinstance(a, StructType) and isinstance(b, StructType):
        return all(_agree(f.dataType, b[f.name].dataType) for f in a.fields if f.name in b.names)
    return a == b or isinstance(a, NumericType) and isinstance(b, NumericType)


def _as_text(df: DataFrame, name: str) -> Column:
    column = F.col(f"`{name}`")
    return F.to_json(column) if isinstance(df.schema[name].dataType, (StructType, ArrayType, MapType)) else column.cast("string")


def union_unlike(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; missing columns are NULL, columns whose types don't agree become text."""
    types: dict[str, list[DataType]] = {}
    for df in frames:
        for field in df.schema.fields:
            types.setdefault(field.name, []).append(field.dataType)
    unlike = {name for name, found in types.items() if not all(_agree(a, b) for a in found for b in found)}
    return union_batches([df.withColumns({n: _as_text(df, n) for n in df.columns if n in unlike}) for df in frames])


def read_with_own_schemas(lines: DataFrame) -> DataFrame:
    """Parse ``lines`` (``key``, ``line``) with a schema inferred per file, payload fields lifted to the top.

    Executors infer the schemas; files with equal ones are parsed together,
    and only the distinct schemas reach the driver. Blank lines are skipped. A
    line that is no JSON object is a row with its text in ``_corrupt_record``.
    """
    spark = lines.sparkSession
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.regexp_replace("line", "^" + BOM, "")
    rows = lines.select("key", text.alias("line")).where(~F.col("line").rlike(r"^\s*$"))
    value = F.when(F.ltrim("line").startswith("{"), F.try_parse_json("line"))
    schemas = rows.groupBy(F.col("key").alias("of")).agg(F.schema_of_variant_agg(value).alias("inferred"))
    path = run_folder(spark, "lines-by-schema")
    rows.join(schemas, F.col("key").eqNullSafe(F.col("of"))).select("line", "inferred").write.parquet(path)
    stored = spark.read.parquet(path)
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for row in stored.select("inferred").distinct().orderBy("inferred").collect():
        schema = column_types(None if row.inferred == "VOID" else row.inferred)
        groups.setdefault(schema.json(), (schema, []))[1].append(row.inferred)
    frames = []
    for schema, inferred in groups.values():
        wanted = StructType([*schema.fields, StructField(CORRUPT, StringType())])
        parsed = stored.where(F.col("inferred").isin(inferred)).select(F.from_json("line", wanted).alias("v"))
        frames.append(flatten_payload(parsed.select("v.*")))
    return union_unlike(frames) if frames else spark.createDataFrame([], f"{CORRUPT} string")
