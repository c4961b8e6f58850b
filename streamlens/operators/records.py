"""Delimited text records: split, validate field by field, type, and keep
rejected lines with the first reason they fail."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import java_split
from streamlens.operators.barrier import evaluate_once

#: A check: (reason, function from the fields array to a Column that is True
#: when the line passes).
Check = tuple[str, Callable[[Column], Column]]


def parse_delimited(df: DataFrame, *, line: str = "line", separator: str = ",",
                    n_fields: int, checks: Sequence[Check],
                    outputs: dict[str, Callable[[Column], Column]],
                    keep: Sequence[str] = (), drop_empty_end: bool = False) -> DataFrame:
    """Split ``line`` at every ``separator`` (a literal). Empty fields are kept,
    with ``drop_empty_end`` only those before another one.

    ``reason`` is ``field_count`` unless there are exactly ``n_fields``
    fields, else the reason of the first failing check, else NULL. Each
    ``outputs`` column is computed from the fields for accepted lines and is
    NULL for rejected ones. Returns ``keep`` columns, outputs, ``reason``.
    """
    split = java_split if drop_empty_end else F.split
    fields = split(F.col(line), _literal_regex(separator))
    staged = df.select(*keep, fields.alias("_fields"))
    f = F.col("_fields")
    reason = F.when(F.size(f) != n_fields, F.lit("field_count"))
    for name, passes in checks:
        reason = reason.when(~F.coalesce(passes(f), F.lit(False)), F.lit(name))
    staged = staged.select(*keep, "_fields", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return evaluate_once(staged.select(
        *keep, *[F.when(ok, make(f)).alias(name) for name, make in outputs.items()], "reason"),
        passthrough=tuple(keep))


def _literal_regex(separator: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in separator)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line."""
    return F.get(fields, index)
