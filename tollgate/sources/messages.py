"""Reading JSON text with a declared schema, keeping malformed input visible.

Used for message logs whose value is one JSON object per message. A missing
key, a JSON null or a value of the wrong JSON type gives NULL for that field
only; text that is not one complete JSON object gives NULL fields and keeps
the raw text in the corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.errors import ConfigError

CORRUPT_COLUMN = "_corrupt_record"

# Policy fields of a submission message, with the types of the landed records.
POLICY_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("policy_number", T.StringType()),
        T.StructField("plate_number", T.StringType()),
        T.StructField("driver_age", T.LongType()),
        T.StructField("vehicle_make", T.StringType()),
        T.StructField("vehicle_year", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("coverage_type", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("deductible", T.LongType()),
        T.StructField("policy_start_date", T.StringType()),
        T.StructField("policy_end_date", T.StringType()),
        T.StructField("submitted_at", T.StringType()),
    ]
)



def _typed(value: Column, dtype: T.DataType) -> Column:
    """A JSON value as ``dtype``; NULL if its JSON type is another one."""
    kind = F.schema_of_variant(value)
    if isinstance(dtype, T.StringType):
        fits = kind == "STRING"
    elif isinstance(dtype, T.IntegralType):
        fits = kind == "BIGINT"
    elif isinstance(dtype, T.FractionalType):
        fits = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    else:
        raise ConfigError(f"No JSON type for a field of type {dtype.simpleString()}")
    return F.when(fits, F.try_variant_get(value, "$", dtype.simpleString()))


def one_object(text: Column) -> Column:
    """The variant ``{"v": object}`` of a text that is exactly one JSON object, else NULL.

    Spark's JSON parser stops after the first complete value, whatever follows.
    So the text is parsed twice, as the one element of an array and as the one
    value of an object: only a text that is exactly one value fits into both. An
    object that repeats a key counts as malformed.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    whole = F.schema_of_variant(in_array).startswith("ARRAY<OBJECT") & in_object.isNotNull()
    return F.when(whole, in_object)


def parse_json_column(text: Column, schema: T.StructType = POLICY_MESSAGE_SCHEMA) -> Column:
    """A struct with the schema's fields and ``_corrupt_record``."""

    def fields(v: Column) -> Column:
        found = [_typed(F.try_variant_get(v, f"$.v.{f.name}", "variant"), f.dataType).alias(f.name) for f in schema.fields]
        return F.struct(*found, F.when(v.isNull(), text).alias(CORRUPT_COLUMN))

    # As the element of an array, the parsed value is computed once for all fields.
    return F.transform(F.array(one_object(text)), fields).getItem(0)


def parse_messages(
    df: DataFrame,
    value_column: str = "msg_value",
    schema: T.StructType = POLICY_MESSAGE_SCHEMA,
    keep: tuple[str, ...] = ("msg_offset",),
) -> DataFrame:
    """``keep`` columns, then the parsed fields and ``_corrupt_record``."""
    parsed = parse_json_column(F.col(value_column), schema)
    return df.select(*keep, parsed.alias("_m")).select(*keep, "_m.*")


def _json_type(value: Column) -> Column:
    """The JSON type of a variant value, by name."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )


def schema_drift(
    df: DataFrame, value_column: str, time_column: str, schema: T.StructType = POLICY_MESSAGE_SCHEMA
) -> DataFrame:
    """(field, json_type, messages, first_seen, last_seen, problem) of the top-level keys in well-formed messages.

    A declared field that an object lacks has the type ``missing``. ``problem``
    is ``unknown_field``, ``wrong_type`` or NULL."""
    declared = {f.name: "string" if isinstance(f.dataType, T.StringType) else "number" for f in schema.fields}
    keys = F.try_variant_get(one_object(F.col(value_column)), "$.v", "map<string,variant>")
    shown = F.transform(
        F.map_entries("_keys"), lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type"))
    )
    lacking = F.transform(
        F.array_except(F.array(*map(F.lit, declared)), F.map_keys("_keys")),
        lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")),
    )
    seen = df.select(F.col(time_column).alias("_at"), keys.alias("_keys")).filter("_keys IS NOT NULL")
    expected = F.create_map(*[F.lit(x) for pair in declared.items() for x in pair])[F.col("field")]
    wrong = ~F.col("json_type").isin("null", "missing") & (F.col("json_type") != expected)
    return (
        seen.select("_at", F.inline(F.concat(shown, lacking)))
        .groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("_at").alias("first_seen"), F.max("_at").alias("last_seen"))
        .withColumn("problem", F.when(expected.isNull(), "unknown_field").when(wrong, "wrong_type"))
    )
