"""JSON fields read from text columns.

Path values are read as text: a JSON string gives its unescaped content, a number or boolean its
JSON spelling, an object or array its compact JSON with members in document order. JSON null,
a missing path, null input and malformed JSON give null. ``get_json_object`` already behaves so
for truncated text, but reads on when something follows a complete value or when quotes are single,
so texts are checked first. Values are not taken from parsed variants, which keep object members
sorted rather than in order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(doc: Column) -> Column:
    """Whether ``doc`` is one JSON value with nothing after it.

    The parser stops at the end of the first value. What closes an array early does not close an object,
    and the other way round, so only a single whole value parses inside of both.
    """
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), doc, F.lit(after))).isNotNull()
    return inside("[", "]") & inside('{"v":', "}")


def json_text(doc: Column, path: str) -> Column:
    """Value at ``path`` of the JSON text ``doc``, as text."""
    return F.when(is_json(doc), F.get_json_object(doc, path))


def json_is_container(doc: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object or array; null when it is absent."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(doc), path, "variant"))
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def json_scalar(doc: Column, path: str) -> Column:
    """Scalar value at ``path`` as text; null for objects, arrays, JSON null, missing paths and
    malformed documents."""
    return F.when(~json_is_container(doc, path), json_text(doc, path))


def json_object_text(text: Column) -> Column:
    """``text`` when it holds a JSON object, else null."""
    return F.when(F.json_object_keys(text).isNotNull(), text)


def nested_json_text(doc: Column, outer: str, inner: str) -> Column:
    """Value at ``inner`` of the value at ``outer``.

    The outer value is extracted as text first and parsed again, so this works both when the
    outer value is an object and when it is that object encoded as a JSON string. A single merged
    path would miss the second form.
    """
    return json_text(json_text(doc, outer), inner)
