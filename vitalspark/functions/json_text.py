"""Strict JSON parsing.

Spark's JSON functions are lenient in ways that would corrupt records: they ignore trailing content after
the first value, coerce values of any type into STRING fields, and round the numbers in those values.
These helpers guard against that. Input is valid only if a sentinel appended to it is parsed as the very
next value, and fields whose JSON type matters are parsed as VARIANT, which also distinguishes a missing
field (SQL null) from an explicit JSON null.

Strings and numbers may have any length. Two parser limits cannot be raised; ``exceeded_limit`` detects
them, so that input exceeding either is rejected with an accurate reason.
"""

from functools import reduce

from vitalspark.functions.sql import identifier, let, string_list, string_literal

_END_SENTINEL = "end_of_json_text"
_UNLIMITED = str(2**31 - 1)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}
_MAX_FIELD_NAME_LENGTH = 50_000

# Matches any JSON text containing a string that starts with an opening brace.
_BRACE_IN_STRING_PATTERN = r'"(?:\{|\\u007[bB])'

# A number with an exponent or more than 15 digits may lose precision as a double, so it is encoded as a
# string prefixed with this tag while its record is extracted from an array.
_NUMBER_TAG = "number-kept-as-text-5c1d9e7a:"
_LOSSY_NUMBER_PATTERN = r"-?(?:[\d.]{17,}+(?![eE])|[\d.]++[eE][-+]?\d++)(?=\s*+[,\]}])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_UP_TO_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LOSSY_NUMBER_PATTERN})[-\d.]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'

# The type VARIANT infers for an integer that overflows BIGINT. Beyond 38 digits it infers DOUBLE.
_LARGE_INTEGER_TYPE_PATTERN = r"\ADECIMAL\((?:19|[23]\d),0\)"


def parse_json(text: str, schema: str, **options: str) -> str:
    """Parse ``text`` with a DDL schema. A field of the wrong type becomes null without affecting the others."""
    option_args = string_list(
        part for option in {**_PARSER_OPTIONS, **options}.items() for part in option
    )
    return f"from_json({text}, {string_literal(schema)}, map({option_args}))"


def is_object(text: str, **options: str) -> str:
    """Check whether ``text`` is exactly one valid JSON object. The result is never null."""
    with_sentinel = f"""concat('[', {text}, ',{{"{_END_SENTINEL}":true}}]')"""
    expected = f"array(named_struct('{_END_SENTINEL}', boolean(NULL)), named_struct('{_END_SENTINEL}', true))"
    return f"({parse_json(with_sentinel, f'ARRAY<STRUCT<{_END_SENTINEL}: BOOLEAN>>', **options)} <=> {expected})"


def exceeded_limit(text: str) -> str:
    """Describe the parser limit that unparseable ``text`` exceeds, or return null if it exceeds none."""
    wrapped = f"""concat('{{"value":', {text}, '}}')"""
    long_name_pattern = rf'"[^"]{{{_MAX_FIELD_NAME_LENGTH + 1},}}+"\s*+:'
    return f"""CASE
        WHEN {is_object(wrapped)} THEN NULL
        WHEN {is_object(wrapped, maxNestingDepth=_UNLIMITED)} THEN 'nested 1,000 levels deep or more'
        WHEN {text} RLIKE r'{long_name_pattern}' THEN 'a field name of over {_MAX_FIELD_NAME_LENGTH:,} characters'
        END"""


def parse_object(text: str, schema: str) -> str:
    """Like ``parse_json``, but return null unless ``text`` is exactly one valid JSON object."""
    return parse_json(f"IF({is_object(text)}, {text}, NULL)", schema)


def array_objects(text: str) -> str:
    """Extract the elements of a JSON array: objects as JSON strings, all other values as null.

    Numbers keep their full precision. The result is null unless ``text`` is exactly one valid array.
    """
    parsed = parse_json(
        f"""concat('[', {_tag_numbers(text)}, ',["{_END_SENTINEL}"]]')""",
        "ARRAY<ARRAY<STRING>>",
    )
    is_valid = f"size(parts) = 2 AND get(parts, 1) = array('{_END_SENTINEL}')"
    elements = let("parts", parsed, f"IF({is_valid}, parts[0], NULL)")
    return _nullify_non_objects(text, elements, parse_json(text, "ARRAY<VARIANT>"))


def field_objects(text: str, field: str) -> str:
    """Like ``array_objects``, but for an array field of a JSON object."""
    elements = f"{parse_json(_tag_numbers(text), f'{field} ARRAY<STRING>')}.{field}"
    return _nullify_non_objects(
        text, elements, f"{parse_json(text, f'{field} ARRAY<VARIANT>')}.{field}"
    )


def _tag_numbers(text: str) -> str:
    tagged = f"""regexp_replace({text}, r'{_UP_TO_LOSSY_NUMBER_PATTERN}', '$1"{_NUMBER_TAG}$2"')"""
    return rf"IF({text} RLIKE r'[:,\[]\s*+{_LOSSY_NUMBER_PATTERN}', {tagged}, {text})"


def _nullify_non_objects(text: str, elements: str, variants: str) -> str:
    # Parsed as STRING, a JSON string that starts with a brace looks like an object. Distinguishing them
    # requires a second parse, which runs only for the rare inputs that contain such a string.
    typed_elements = f"IF({text} RLIKE r'{_BRACE_IN_STRING_PATTERN}', coalesce({variants}, array()), array())"
    is_json_object = (
        "startswith(element, '{') AND NOT (schema_of_variant(typed) <=> 'STRING')"
    )
    untagged = rf"""regexp_replace(element, r'"{_NUMBER_TAG}([-+.\deE]+)"', '$1')"""
    restored = f"IF(contains(element, '{_NUMBER_TAG}'), {untagged}, element)"
    return f"zip_with({elements}, {typed_elements}, (element, typed) -> IF({is_json_object}, {restored}, NULL))"


def string_value(variant: str) -> str:
    """Extract a JSON string as a STRING. Any other type yields null."""
    return f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def id_value(variant: str, text: str, *path: str) -> str:
    """Extract a JSON string or integer as a STRING, so that ``7`` equals ``"7"``. Any other type yields null.

    ``variant`` is the value at ``path`` in the JSON object ``text``, which is reparsed to recover the digits
    of an integer too large for VARIANT to represent exactly.
    """
    field_names = [identifier(name) for name in path]
    schema = reduce(
        lambda inner, name: f"STRUCT<{name}: {inner}>", reversed(field_names), "STRING"
    )
    digits = rf"get(regexp_extract_all({parse_json(text, schema)}.{'.'.join(field_names)}, r'\A-?\d++\z', 0), 0)"
    value_type = f"schema_of_variant({variant})"
    is_lossless = f"{value_type} IN ('STRING', 'BIGINT') OR {value_type} RLIKE r'{_LARGE_INTEGER_TYPE_PATTERN}'"
    return f"CASE WHEN {is_lossless} THEN string({variant}) WHEN {value_type} = 'DOUBLE' THEN {digits} END"


def number_value(variant: str) -> str:
    """Cast a JSON number or boolean (true is 1, false is 0) to DOUBLE. Any other type yields null."""
    return f"IF(schema_of_variant({variant}) = 'STRING', NULL, try_cast({variant} AS DOUBLE))"


def object_entries(variant: str) -> str:
    """Return the ``key`` and VARIANT ``value`` of each field of a JSON object, or an empty array for other types."""
    return (
        f"coalesce(map_entries(try_cast({variant} AS MAP<STRING, VARIANT>)), array())"
    )
