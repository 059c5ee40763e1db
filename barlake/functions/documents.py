"""Strict parsers for JSON and URL-encoded keys. Malformed input returns null instead of raising."""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    try_url_decode,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

VARIANT = VariantType()

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "__seal"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the schema's top-level fields from a valid JSON object; return null for other input.

    Declare fields as ``VARIANT`` so that an unexpected value type does not fail the document and a
    missing key (SQL null) can be distinguished from a JSON null. Configures the active session to
    allow duplicate keys, keeping the last value.
    """
    allow_duplicate_json_keys(SparkSession.active())
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in
    # an array whose second element is a sentinel holding its hash, which the input cannot forge.
    checksum = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_KEY}":"'), checksum, lit('"}]')
    )
    element_schema = StructType(list(schema)).add(_SENTINEL_KEY, StringType())

    def unwrap_document(pair: Column) -> Column:
        is_valid = (size(pair) == 2) & (get(pair, 1)[_SENTINEL_KEY] == checksum)
        return when(is_valid, get(pair, 0).dropFields(_SENTINEL_KEY))

    return _evaluate_once(
        from_json(wrapped, ArrayType(element_schema), _STRICT_JSON), unwrap_document
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants. Spark rejects them and offers only a session override."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def extract_json_strings(value: Column) -> Column:
    """Return only the string elements of a JSON array, or null if the value is not an array."""
    elements = try_variant_get(value, "$", "array<variant>")
    strings = F.filter(elements, lambda element: schema_of_variant(element) == "STRING")
    return strings.cast("array<string>")


def url_decoded(text: Column) -> Column:
    """Decode ``%XX`` and ``+``, returning null for malformed escapes or invalid UTF-8."""
    # The decoder replaces invalid bytes with U+FFFD, so mask any already in the input first.
    masked = regexp_replace(text, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}", "_")
    has_invalid_bytes = try_url_decode(masked).contains(_REPLACEMENT_CHAR)
    return _evaluate_once(
        try_url_decode(text),
        lambda key: when(~(key.contains(_REPLACEMENT_CHAR) & has_invalid_bytes), key),
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` once however often it is referenced."""
    return transform(array(expr), func)[0]
