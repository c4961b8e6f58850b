"""String expressions: Java-compatible splitting, masking and trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Single ASCII whitespace character (space, tab, LF, VT, FF, CR); Java's ``\s``.
WHITESPACE = r"\s"
#: Maximal run of characters other than ASCII letters, digits and underscore;
#: Java's ``\W+``.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"

#: Characters the description mask turns into spaces: digits and
#: . , / # ! $ % ^ & * ; : = _ ` ~ ( ) -
MASK_BLANKED_CLASS = r"[0-9.,/#!$%^&*;:=_`~()\-]"
#: Runs of four or more lower-case x, deleted by the mask.
MASK_X_RUN = r"x{4,}"
#: Characters U+0000 to U+0020 at either end, as removed by Java's trim.
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def java_split(col: Column, separator: str) -> Column:
    """Split like Java's ``String.split(regex)``.

    Leading and inner empty tokens stay, trailing ones are removed; an empty
    string gives ``[""]`` and a string made only of separators gives ``[]``.
    ``separator`` is a Java regular expression matching one separator.
    """
    tokens = F.split(col, separator)
    ends = F.transform(tokens, lambda token, i: F.when(token != "", i + 1).otherwise(0))
    return F.when(col == "", F.array(F.lit(""))).otherwise(F.slice(tokens, F.lit(1), F.array_max(ends)))


def mask_description(col: Column) -> Column:
    """Mask a card-transaction description.

    In order: digits and punctuation become spaces, runs of four or more
    lower-case ``x`` are deleted, U+0000-U+0020 are stripped from both ends,
    and runs of spaces collapse to one. Tabs inside the text are kept.
    """
    blanked = F.regexp_replace(col, MASK_BLANKED_CLASS, " ")
    no_x = F.regexp_replace(blanked, MASK_X_RUN, "")
    trimmed = F.regexp_replace(no_x, CONTROL_EDGES, "")
    return F.regexp_replace(trimmed, " {2,}", " ")


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing space characters only."""
    return F.regexp_replace(col, r"^ +| +$", "")


def comma_items(col: Column, normalize=None) -> Column:
    """Split a comma list, trim each item (spaces), optionally normalize it
    (for example ``F.upper``), and drop empty items."""
    items = F.transform(F.split(col, ","), lambda x: trim_spaces(x))
    if normalize is not None:
        items = F.transform(items, normalize)
    return F.filter(items, lambda x: x != "")
