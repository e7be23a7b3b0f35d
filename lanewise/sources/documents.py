"""Strict JSON parsing of a ``payload`` column with Spark's built-in parsers.

By default, those parsers ignore content after the first value, reject ``7.0`` as an integer and
accept some invalid JSON. This module enforces the following rules instead:

* a payload must be exactly one well-formed JSON object;
* integer fields accept only JSON numbers, and truncate any fractional part;
* duplicate keys resolve to the last value. This requires enabling the session's
  ``spark.sql.variant.allowDuplicateKeys``, which is set here and read by Spark at execution time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lanewise.functions.records import fits_doubles
from lanewise.operators.planning import evaluate_once, ensure_parallelism

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_BLANK_PATTERN = r"\A[ \t\r\n]*\z"
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"


def with_json_object(df: DataFrame, should_parse: Column | bool = True) -> DataFrame:
    """Add ``json_object``: the payload as a variant, or null if it is not a single JSON object.

    Rows for which ``should_parse`` is false are not parsed and get null.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = col("payload")
    is_candidate = lit(should_parse) & payload.rlike(_OBJECT_START_PATTERN)
    parsed = evaluate_once(
        df, sealed=when(is_candidate, try_parse_json(_wrap_with_checksum(payload)))
    )
    is_single_value = try_variant_get(
        "sealed", "$.values[1].seal", "string"
    ) == _checksum(payload)
    json_object = when(
        is_single_value, try_variant_get("sealed", "$.values[0]", "variant")
    )
    return parsed.withColumn("json_object", json_object).drop("sealed")


def parse_documents(df: DataFrame, schema: StructType, is_valid: Column) -> DataFrame:
    """Parse each payload into a ``document`` struct of ``schema``, or set a rejection ``reason``.

    ``is_valid`` is an additional predicate on ``document``, applied after type validation passes.
    The reasons are ``empty``, ``not_json`` and ``wrong_shape``. Only rejected rows keep their
    ``payload``.

    On the fast path, a valid payload is parsed once, with numbers read as doubles. The rest fall
    back to the slower variant parser, which distinguishes syntax errors from type errors, drops
    overridden values of duplicate keys, and reads numbers that a double cannot represent.
    """
    first_pass = _with_parsed_json(
        ensure_parallelism(df), "first_look", col("payload"), schema
    ).withColumn(
        "is_settled", col("first_look").isNotNull() & fits_doubles(schema, "first_look")
    )
    second_pass = _with_parsed_json(
        with_json_object(first_pass, ~col("is_settled")),
        "second_look",
        to_json("json_object"),
        schema,
    )
    typed = second_pass.withColumn("document", coalesce("first_look", "second_look"))
    reason = (
        when(col("document").isNotNull(), when(~is_valid, "wrong_shape"))
        .when(col("json_object").isNotNull(), "wrong_shape")
        .when(~col("payload").rlike(_BLANK_PATTERN), "not_json")
        .otherwise("empty")
    )
    exact_document = when(
        col("is_settled"), col("document").try_cast(schema)
    ).otherwise(col("json_object").try_cast(schema))
    is_rejected = col("reason").isNotNull()
    output_columns = {
        "document": when(~is_rejected, exact_document),
        "payload": when(is_rejected, col("payload")),
    }
    validated = evaluate_once(typed, reason=reason)
    return validated.withColumns(output_columns).select(
        *df.columns, "document", "reason"
    )


def rejections(parsed: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`parse_documents`, with their payload and reason."""
    return parsed.filter(col("reason").isNotNull()).drop("document")


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap ``text`` in a JSON envelope whose ``values`` array ends with the checksum of ``text``.

    The checksum is parsed as the second element only if ``text`` is exactly one JSON value.
    """
    return concat(
        lit('{"values":['), text, lit(',{"seal":"'), _checksum(text), lit('"}]}')
    )


def _checksum(text: Column) -> Column:
    return F.hex(xxhash64(text))


def _with_parsed_json(
    df: DataFrame, output_column: str, text: Column, schema: StructType
) -> DataFrame:
    """Add ``text`` parsed as ``schema`` with longs as doubles; null on a syntax or type error."""
    element_schema = _longs_to_doubles(schema).add("seal", StringType())
    envelope_schema = (
        StructType().add("values", ArrayType(element_schema)).add("fault", StringType())
    )
    parsed = evaluate_once(
        df,
        sealed=from_json(
            _wrap_with_checksum(text), envelope_schema, _STRICT_JSON_OPTIONS
        ),
    )
    document, trailer = (get("sealed.values", index) for index in (0, 1))
    is_valid = col("sealed.fault").isNull() & (trailer["seal"] == _checksum(text))
    return parsed.withColumn(
        output_column, when(is_valid, document.dropFields("seal"))
    ).drop("sealed")


def _longs_to_doubles(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(field.name, _longs_to_doubles(field.dataType))
                for field in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_longs_to_doubles(dtype.elementType))
    return DoubleType() if dtype == LongType() else dtype
