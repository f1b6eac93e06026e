"""Parsing of texts that must be one whole JSON value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _framed(text: Column) -> Column:
    """The text parsed as one member of an object with a mark behind it.

    Spark's parser stops after the first value; further text breaks the object
    or adds members to it.
    """
    return F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')))


def _whole(framed: Column) -> Column:
    members = F.try_variant_get(framed, "$", "map<string,variant>")
    whole = (F.size(members) == 2) & (F.try_variant_get(framed, "$.end", "int") == 1)
    return F.when(whole, F.try_variant_get(framed, "$.v", "variant"))


def with_parsed(df: DataFrame, text: Column, name: str, read: Callable[[Column], Column] = lambda value: value) -> DataFrame:
    """``df`` with what ``read`` takes from the VARIANT of a text that is exactly one JSON value, else from null.

    The text is parsed once for each row: the value comes out of an explode of
    one element, which later filters and projections cannot repeat.
    """
    value = F.transform(F.transform(F.array(_framed(text)), _whole), read)
    return df.select("*", F.explode_outer(value).alias(name))


def is_object(value: Column) -> Column:
    # Only the top level is read; a schema would take the whole value.
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def is_true(holder: Column, field: str) -> Column:
    """Whether a member is the boolean true, not text or a number that stands for it."""
    value = F.try_variant_get(holder, f"$.{field}", "variant")
    return F.coalesce((F.schema_of_variant(value) == "BOOLEAN") & F.try_variant_get(value, "$", "boolean"), F.lit(False))
