"""Deterministic surrogate keys.

A key is the lower-case hex MD5 of its parts' text joined by ``-``, a NULL part
written ``_null_``. Facts and dimensions compute the same key from the same natural
values, so neither side needs a lookup join to agree. Parts are cast to text by Spark:
dates print as ``YYYY-MM-DD``; amounts must be given as decimals, never as doubles,
because a double's text is engine-specific.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_TOKEN = "_null_"


def key_part(part: Column | str) -> Column:
    """The text one part contributes to a key."""
    col = F.col(part) if isinstance(part, str) else part
    return F.coalesce(col.cast("string"), F.lit(NULL_TOKEN))


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 key of the given parts, NULL-safe and order-sensitive."""
    if not parts:
        raise ValueError("a surrogate key needs at least one part")
    return F.md5(F.concat_ws("-", *[key_part(p) for p in parts]))


def amount_text(amount: Column) -> Column:
    """An amount as the key text ``5.0000`` (decimal with four places)."""
    return amount.try_cast("decimal(18,4)").cast("string")


def row_digest(df_schema: StructType, cols: list[str]) -> Column:
    """128-bit digest of whole rows: equal exactly when all ``cols`` are equal.

    NULLs compare equal (a NULL field is omitted from the JSON text, whose field
    names make that unambiguous) and -0.0 equals 0.0, as in SQL ``DISTINCT``.
    Timestamps enter as whole microseconds, as JSON text would round them to
    milliseconds. Used to find exact copies while shuffling 16 bytes per row
    instead of the row.
    """
    parts = []
    for name in cols:
        c = F.col(name)
        kind = df_schema[name].dataType.typeName()
        if kind in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        elif kind in ("timestamp", "timestamp_ntz"):
            c = F.unix_micros(c.cast("timestamp"))
        parts.append(c.alias(name))
    return F.md5(F.to_json(F.struct(*parts)))


def surrogate_keys(df: DataFrame, spec: dict[str, list[str]]) -> DataFrame:
    """Add one surrogate key column per entry of ``spec`` (name -> natural-key columns)."""
    return df.select("*", *[surrogate_key(*cols).alias(name) for name, cols in spec.items()])
