"""Evaluate expensive per-row parsing exactly once.

When a later ``filter`` refers to columns computed by a projection, Catalyst
pushes the filter below the projection and substitutes the column
definitions into the condition. For cheap columns this is good; for parsed
JSON or strict text checks it means the parse runs again for every
reference in the condition. Passing the parsed row through a one-element
``inline`` generator keeps its columns as computed values: filters on them
stay above the generator, while filters on the input columns still reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, passthrough=()) -> DataFrame:
    """``df`` unchanged, with its columns computed once per row.

    ``passthrough`` names plain input columns; they are carried beside the
    generator, so Catalyst can still drop them when nothing downstream reads
    them (and the scan then skips them).
    """
    computed = [c for c in df.columns if c not in passthrough]
    out = df.select(*passthrough, F.inline(F.array(F.struct(*[F.col(c) for c in computed]))))
    return out.select(*df.columns)
