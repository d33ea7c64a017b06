"""Reading numbers out of text columns.

Broker files and message payloads carry numbers as text ("45.0", " 38", "1e2",
"n/a", "1,250.00"). Spark's own string-to-double cast is more lenient than we
want (it accepts "Infinity", a trailing "d", tabs around the value), so the
text is first matched against a strict numeric pattern and only then cast.
Everything stays a native expression, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number with optional sign, fraction and exponent, or NaN, with
# leading and trailing U+0020 spaces allowed and nothing else.
NUMBER_TEXT_PATTERN = r"^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *\z"


def text_to_number(col: Column) -> Column:
    """Double value of numeric text, or NULL when the text is not a number."""
    return F.when(col.rlike(NUMBER_TEXT_PATTERN), F.trim(col).try_cast("double"))


def as_number(col: Column, dtype: T.DataType) -> Column:
    """The column as a comparable number: numeric types as they are, text read
    through :func:`text_to_number`, anything else tried as a double."""
    if isinstance(dtype, T.NumericType):
        return col
    if isinstance(dtype, T.StringType):
        return text_to_number(col)
    return col.try_cast("double")
