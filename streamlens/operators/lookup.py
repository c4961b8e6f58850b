"""Broadcast lookups in a small dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingKeyError(LookupError):
    """Raised by :func:`broadcast_lookup` with ``on_missing="error"``."""


def broadcast_lookup(df: DataFrame, dim: DataFrame, *, key: str, values: Sequence[str],
                     latest_by: str | None = None, on_missing: str = "null") -> DataFrame:
    """Left-join ``values`` of ``dim`` onto ``df`` by ``key``.

    ``dim`` is first reduced to one row per key (the row with the largest
    ``latest_by`` when given, so a later duplicate replaces an earlier one),
    so the join can never multiply rows.
    ``on_missing``: ``"null"`` keeps unmatched rows with NULL values,
    ``"drop"`` removes them, ``"error"`` raises :class:`MissingKeyError`.
    """
    if latest_by:
        pick = F.max_by(F.struct(*values), F.col(latest_by))
    else:
        pick = F.max(F.struct(*values))
    one = dim.groupBy(key).agg(pick.alias("_v")).select(key, *[F.col(f"_v.{v}").alias(v) for v in values])
    one = one.withColumn("_found", F.lit(True))
    joined = df.join(one, key, "left")
    if on_missing == "drop":
        joined = joined.filter(F.col("_found").isNotNull())
    elif on_missing == "error":
        missing = joined.filter(F.col("_found").isNull()).limit(1).count()
        if missing:
            raise MissingKeyError(f"keys of {key!r} missing from the dimension")
    elif on_missing != "null":
        raise ValueError("on_missing must be 'null', 'drop' or 'error'")
    return joined.drop("_found")
