"""Column expressions that read text: instants, numbers and JSON arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 instant with a 'Z' or +hh:mm / -hh:mm offset, fraction optional (up to
# nanoseconds; Spark keeps microseconds).
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 text with an explicit zone into a UTC timestamp.

    Missing, empty and impossible values (hour 25, a date alone, no zone) give NULL.
    """
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT))


def to_number(text: Column) -> Column:
    """Text read as a double, NULL when it is not numeric."""
    return text.try_cast("double")


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_array(text: Column, array_type: T.ArrayType) -> Column:
    """Parse JSON text into an array; invalid JSON and the text ``null`` give NULL.

    The parser stops behind the first value and ignores what follows. So the text is read as
    one field of an object, and counts only if the field behind it is found too.
    """
    fields = T.StructType([T.StructField("value", array_type), T.StructField("end", T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), fields, STRICT_JSON)
    value = F.get(F.filter(F.array(parsed), lambda p: p["end"] == 1), 0)["value"]
    # Text like '[1],"x":[2]' would add fields of its own; in an array it is invalid.
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(array_type), STRICT_JSON)
    return F.when(~text.rlike(r'\]\s*,\s*"[^"]*"\s*:') | alone.isNotNull(), value)
