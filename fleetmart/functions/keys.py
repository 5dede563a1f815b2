"""Deterministic surrogate keys.

A key is the lower-case hex MD5 of the values' text joined by ``-``, with
``_null_`` standing for NULL, so a key is never NULL and equal inputs give
equal keys on every run and every engine. Coordinates are written with
exactly nine fraction digits and instants as ``yyyy-MM-dd HH:mm:ss.SSSSSS``
UTC, so the text does not depend on how an engine prints doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timestamps import timestamp_key_text

NULL_TEXT = "_null_"
SEPARATOR = "-"


def coordinate_text(col: Column) -> Column:
    """A coordinate as a plain decimal with nine fraction digits, in every SQL mode.

    Only decimals below a millionth may print with an exponent; these are written
    from whole billionths.
    """
    value = col.cast("decimal(38,9)")
    digits = (F.abs(value) * F.lit(10**9).cast("decimal(10,0)")).cast("decimal(38,0)").cast("string")
    digits = F.lpad(digits, F.greatest(F.length(digits), F.lit(10)), F.lit("0"))
    sign = F.when(value < 0, "-").otherwise("")
    small = F.concat(sign, F.regexp_replace(digits, r"(\d{9})$", ".$1"))
    return F.when(F.abs(value) >= F.lit(0.000001).cast("decimal(9,9)"), value.cast("string")).otherwise(small)


def key_text(col: Column, kind: str = "string") -> Column:
    """Text of one key part, ``_null_`` for NULL."""
    if kind == "double":
        text = coordinate_text(col)
    elif kind == "timestamp":
        text = timestamp_key_text(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def surrogate_key(*parts: tuple[Column, str] | Column) -> Column:
    """MD5 key of the parts; each part is a column or ``(column, kind)``.

    ``kind`` is ``"double"`` for coordinates, ``"timestamp"`` for instants and
    ``"string"`` otherwise.
    """
    texts = []
    for p in parts:
        col, kind = p if isinstance(p, tuple) else (p, "string")
        texts.append(key_text(col, kind))
    return F.md5(F.concat_ws(SEPARATOR, *texts))


# Key of the (NULL, NULL) coordinate pair: the shared key of every event
# without a position, and therefore the one hot location key.
NULL_PAIR_KEY = "103ca52e7aeba581cd398fd0136e22ab"
