"""Reading fields of JSON text as text.

The document is parsed once into a VARIANT with ``try_parse_json`` (text that is
not valid JSON becomes NULL) and each path is read from it. Values come back as
text: strings unquoted with escapes decoded, numbers as written. A VARIANT keeps
a number such as ``3405050.0`` as the decimal ``3405050``; since the producer
writes integers without a point and other numbers in shortest decimal form, a
value stored as a whole decimal was written with a trailing ``.0``, which is put
back. Everything stays inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The booking details fields the marts report, as output name -> JSON path.
BOOKING_DETAIL_PATHS: Mapping[str, str] = {
    "total_people": "$.rooms.count",
    "total_adult": "$.rooms.passengerCount.adult",
    "total_booking_price": "$.totalBookingPrice",
    "category": "$.category",
    "city": "$.city",
}


def parse_json_lenient(text: str | Column) -> Column:
    """VARIANT of the text, or NULL when the text is NULL or not valid JSON.

    An object that repeats a key is invalid, unless the session sets
    ``spark.sql.variant.allowDuplicateKeys``; the last value then counts."""
    c = F.col(text) if isinstance(text, str) else text
    # The parser stops behind the first value. Text after it shows when the whole stands inside
    # an array and inside an object, where no such text is valid in both.
    whole = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))).isNotNull() & F.try_parse_json(F.concat(F.lit('{"d":'), c, F.lit("}"))).isNotNull()
    return F.when(whole, F.try_parse_json(c))


def variant_text(doc: Column, path: str) -> Column:
    """Text of the value at ``path`` of a VARIANT; NULL for a missing key or JSON null."""
    value = F.variant_get(doc, path, "variant")
    text = F.variant_get(doc, path, "string")
    whole_decimal = F.schema_of_variant(value).rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(whole_decimal, F.concat(text, F.lit(".0"))).otherwise(text)


def json_text_fields(doc: str | Column, paths: Mapping[str, str] = BOOKING_DETAIL_PATHS) -> list[Column]:
    """Columns reading each path from one parsed VARIANT column ``doc``.

    Parse the text once into a column with :func:`parse_json_lenient`, then
    select these; Catalyst keeps the parse in its own projection.
    """
    d = F.col(doc) if isinstance(doc, str) else doc
    return [variant_text(d, p).alias(name) for name, p in paths.items()]
