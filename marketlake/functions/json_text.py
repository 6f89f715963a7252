"""Expressions for strict parsing of JSON strings with an unknown schema."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import let, lookup
from marketlake.functions.text import strip

# Takes a JSON path such as ".data[0]" and a Spark type. Returns that value, or null if it is missing or the cast fails.
Getter = Callable[[str, str], Column]

_END_SENTINEL = "end of the enclosed value"

# Fast path: nearly all label and price arrays contain only strings without escapes. Skipping the JSON parser
# makes reading them three times as fast.
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_LIST_PATTERN = (
    rf"\A\[{_PLAIN_STRING_PATTERN}(?:, ?{_PLAIN_STRING_PATTERN})*+\]\z"
)


def read_json(text: Column, extractor: Callable[[Getter], Column]) -> Column:
    """Parse the JSON ``text`` once and return the result of ``extractor``, or null if the JSON is malformed.

    Unquoted NaN, duplicate keys and trailing content count as malformed.
    """

    def extract_if_complete(wrapped: Column) -> Column:
        value = extractor(
            lambda path, data_type: F.try_variant_get(wrapped, f"$[0]{path}", data_type)
        )
        return F.when(
            F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL, value
        )

    # Spark stops after the first complete value. Wrapping the text in an array with a sentinel forces a full parse.
    return let(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))),
        extract_if_complete,
    )


def parse_json(text: Column, data_type: str = "variant", path: str = "") -> Column:
    """Parse the JSON ``text``, or the value at ``path``, as ``data_type``. Return null if it is missing or invalid."""
    return read_json(text, lambda get: get(path, data_type))


def json_elements(text: Column) -> Column:
    """Return each element of a JSON array as JSON text, or null if ``text`` is not a valid array."""
    parsed = F.transform(
        parse_json(text, "array<variant>"), lambda element: F.to_json(element)
    )
    return F.when(
        text.rlike(_PLAIN_LIST_PATTERN),
        F.regexp_extract_all(text, F.lit(_PLAIN_STRING_PATTERN), 0),
    ).otherwise(parsed)


def json_array_size(text: Column) -> Column:
    """Return the number of elements in a JSON array, or null if ``text`` is not a valid array."""
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    parsed_size = F.array_size(parse_json(text, "array<variant>"))
    return F.when(
        text.rlike(_PLAIN_LIST_PATTERN), (quote_count / 2).cast("int")
    ).otherwise(parsed_size)


def element_text(element: Column) -> Column:
    """Decode an element from :func:`json_elements`: unquote strings, map JSON null to null, keep other JSON text."""
    return F.when(
        element.contains("\\"), F.try_parse_json(element).cast("string")
    ).when(element != "null", F.btrim(element, F.lit('"')))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.when(
        value.isNotNull(), F.coalesce(lookup(type_names, spark_type), F.lit("number"))
    )


def json_boolean(value: Column) -> Column:
    """Cast a JSON boolean variant to boolean. Strings such as ``"true"`` and numbers become null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_string(value: Column) -> Column:
    """Cast a JSON string variant to string. All other types become null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def clean_json(text: Column) -> Column:
    """Normalize any text to valid JSON, preserving unparseable input.

    Null and blank text become ``null``, valid arrays and objects are kept, and everything else is encoded as a
    JSON string.
    """
    stripped = strip(text)
    starts_with_bracket = stripped.startswith("[") | stripped.startswith("{")
    return (
        F.when(text.rlike(_PLAIN_LIST_PATTERN), text)
        .when(text.isNull() | (stripped == ""), "null")
        .when(starts_with_bracket & parse_json(stripped).isNotNull(), stripped)
        .otherwise(F.to_json(text.cast("variant")))
    )


def clean_json_kind(cleaned_json: Column) -> Column:
    """Return the JSON type of a :func:`clean_json` result: ``array``, ``object``, ``string`` or ``null``."""
    return (
        F.when(cleaned_json.startswith("["), "array")
        .when(cleaned_json.startswith("{"), "object")
        .when(cleaned_json.startswith('"'), "string")
        .otherwise("null")
    )
