"""Typed access to fields of JSON text.

``from_json`` with a ``STRING`` field would turn the number ``5`` into the
text ``"5"``, so fields are read as ``VARIANT`` and their JSON type is checked
before use. One ``from_json`` call reads all requested fields of a message and
tells objects apart from invalid text, arrays and scalars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_NUMERIC_SCHEMA = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANTs hold objects in which a key is repeated; its last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def object_fields(text: Column, names: Sequence[str]) -> Column:
    """Struct of the named top-level fields as VARIANTs (NULL when absent), or
    NULL unless ``text`` is one valid JSON object and nothing else.

    A parser stops at the end of the object. Between brackets the text has to be
    a list of one element, so text after the object shows.
    """
    schema = "array<struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">>"
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, {"allowSingleQuotes": "false"})
    # As a lambda's variable the parsed list is made once, however often it is used.
    only = F.transform(F.array(F.when(text.rlike(r"\}\s*\z"), listed)), lambda x: F.when(F.size(x) == 1, F.get(x, F.lit(0))))
    return F.get(only, F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one valid JSON object and nothing else (False for
    NULL text)."""
    return object_fields(text, ["any"]).isNotNull()


def kind(variant: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(variant)


def as_string(variant: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(kind(variant) == "STRING", F.try_variant_get(variant, "$", "string"))


def as_number(variant: Column) -> Column:
    """The value as a double when it is a JSON number, else NULL."""
    return F.when(kind(variant).rlike(_NUMERIC_SCHEMA),
                  F.try_variant_get(variant, "$", "double"))


def is_object(variant: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.coalesce(kind(variant).startswith("OBJECT"), F.lit(False))


def as_array(variant: Column) -> Column:
    """The elements when the value is a JSON array, else NULL."""
    return F.try_variant_get(variant, "$", "array<variant>")
