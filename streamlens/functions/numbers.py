"""Strict integer parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optional minus sign followed by ASCII digits, nothing else.
SIGNED_DIGITS = r"^-?[0-9]+\z"
#: ASCII digits only.
DIGITS = r"^[0-9]+\z"


def strict_int(col: Column, signed: bool = True) -> Column:
    """Parse ``col`` as a 32-bit integer, or NULL.

    Only an optional ``-`` (when ``signed``) and ASCII digits are accepted; no
    spaces, ``+``, decimal point or exponent. Values outside the 32-bit range
    give NULL instead of an error.
    """
    pattern = SIGNED_DIGITS if signed else DIGITS
    return F.when(col.rlike(pattern), col.try_cast("int"))
