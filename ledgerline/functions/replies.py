"""Strict reading of a language model's JSON replies, inside the JVM.

Spark's Variant parser rejects single quotes, code fences, trailing commas,
leading zeros and NaN, but it stops after the first complete value and
ignores whatever follows. To accept only a reply that is exactly one JSON
value, the reply is parsed inside a two-element array whose second element
is a fixed marker string: trailing text, a second value or an early `]`
either breaks the parse or changes the array's size or its last element.

A usable reply is one JSON object whose `results` key is absent or an array
of objects. Within a result, `description_index` counts only as a JSON
number with an integer value (the string "1" does not), and `account` and
`confidence` only as JSON strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKER = "~end-of-reply~7c1f~"
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def reply_value(reply: Column) -> Column:
    """The reply as a Variant when it is exactly one strict JSON value, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), reply, F.lit(',"' + _MARKER + '"]')))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(items[1], "$", "string") == F.lit(_MARKER))
    return F.when(F.coalesce(whole, F.lit(False)), items[0])


def is_object(v: Column) -> Column:
    return F.coalesce(_type_of(v).startswith("OBJECT"), F.lit(False))


def results_of(obj: Column) -> Column:
    """The `results` array of elements (variants); null when absent or not an array."""
    return F.try_variant_get(obj, "$.results", "array<variant>")


def has_usable_shape(obj: Column) -> Column:
    """An object whose `results` key is absent, or an array whose elements are all objects."""
    results_type = _type_of(F.try_variant_get(obj, "$.results", "variant"))
    all_objects = F.forall(results_of(obj), lambda e: F.coalesce(_type_of(e).startswith("OBJECT"), F.lit(False)))
    return is_object(obj) & (results_type.isNull() | (results_type.startswith("ARRAY") & all_objects))


def integer_field(element: Column, path: str) -> Column:
    """A JSON number with an integer value as int; null for strings, fractions, others."""
    v = F.try_variant_get(element, path, "variant")
    t = _type_of(v)
    is_number = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    d = F.try_variant_get(v, "$", "double")
    integral = is_number & (d == F.floor(d)) & (F.abs(d) <= F.lit(2147483647))
    return F.when(F.coalesce(integral, F.lit(False)), d.cast("int"))


def string_field(element: Column, path: str) -> Column:
    """A JSON string value; null when absent or of another type."""
    v = F.try_variant_get(element, path, "variant")
    return F.when(_type_of(v) == "STRING", F.try_variant_get(v, "$", "string"))
