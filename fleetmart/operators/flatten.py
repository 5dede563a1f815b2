"""Flatten nested event envelopes into the flat raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import RAW, RAW_RENAMES


#: Columns of the envelope itself; all others are in its payload.
ENVELOPE_COLUMNS = ("event", "on", "at", "organization_id")


def _leaves(prefix: list[str], dtype: StructType) -> list[list[str]]:
    out = []
    for field in dtype.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, StructType):
            out.extend(_leaves(path, field.dataType))
        else:
            out.append(path)
    return out


def _ref(path: list[str]) -> Column:
    col = F.col(f"`{path[0]}`")
    for name in path[1:]:
        col = col.getField(name)
    return col


def flatten_payload(df: DataFrame, column: str = "data") -> DataFrame:
    """Lift the leaves of the struct ``column`` to top level and drop it.

    Leaf names lose the ``column.`` prefix but keep inner paths, so
    ``data.id`` becomes ``id`` and ``data.location.lat`` becomes
    ``location.lat``. A NULL payload gives NULL leaves. One ``select``; no
    data moves.
    """
    cols = []
    for field in df.schema.fields:
        if field.name == column and isinstance(field.dataType, StructType):
            for path in _leaves([], field.dataType):
                cols.append(_ref([column] + path).alias(".".join(path)))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def rename_raw_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename flattened names to raw-table names; absent names are ignored."""
    mapping = RAW_RENAMES if mapping is None else mapping
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def conform_raw(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exactly the ten raw columns in order; missing ones become typed NULLs.

    Columns named in ``keep`` (such as ``source_key``) follow them unchanged.
    """
    cols = []
    for field in RAW.fields:
        if field.name in df.columns:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    cols += [F.col(f"`{c}`") for c in keep]
    return df.select(*cols)


def envelope_to_raw(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nested envelope rows (any extra columns) to the flat raw form.

    Each raw column is taken by its full path (``data.location.lat``), so
    whatever else the envelope or its payload holds cannot clash with it; a
    missing path gives NULL. Columns named in ``keep`` are carried after the
    ten raw columns.
    """
    inner = {raw: name for name, raw in RAW_RENAMES.items()}
    cols = []
    for field in RAW.fields:
        name = inner.get(field.name, field.name)
        path = [name] if name in ENVELOPE_COLUMNS else ["data", *name.split(".")]
        found = _ref(path) if _has_path(events.schema, path) else F.lit(None)
        cols.append(found.cast(field.dataType).alias(field.name))
    return events.select(*cols, *[F.col(f"`{c}`") for c in keep])


def _has_path(schema: StructType, path: list[str]) -> bool:
    for name in path:
        if not isinstance(schema, StructType) or name not in schema.names:
            return False
        schema = schema[name].dataType
    return True


def union_batches(batches: list[DataFrame]) -> DataFrame | None:
    """Union-all of per-file frames by column name; missing columns become NULL.

    Repeats stay. Returns None for no batches (nothing to load).
    """
    out = None
    for df in batches:
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
