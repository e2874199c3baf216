"""Strict JSON parsing with built-in expressions. Functions take and return Spark SQL expression strings.

``from_json`` alone is too permissive to validate payloads: it ignores trailing text after the first value,
returns partial results, prefers the first of any duplicate keys, and cannot distinguish ``"1"`` from ``1``.

To preserve value types, :func:`members` prefixes every string with a marker before parsing. The result is
a map whose values are *tokens*: the marker plus the content for a string, or the JSON text for any other
type. Pass a column name to functions that reference an argument more than once.

The parser also rejects valid JSON that exceeds its size limits; :mod:`ratewell.functions.large_json` handles that.
"""

_STRING_MARKER = "~"
# The closing quote is optional; otherwise a truncated string would be rescanned from every escaped quote.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_TOKEN_MAP_TYPE = "map<string,string>"
_PARSER_OPTIONS = f"map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'corrupt', 'maxStringLen', '{2**31 - 1}')"
# A token that starts with any other character is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_SENTINEL = "whole-document"


def parse_object(text: str, fields: str) -> str:
    """Parse the text into a struct of ``fields``, or return null unless it is a single JSON object matching them."""
    return _reject_unquoted_inf(
        text,
        f"get({_parse_with_sentinels(text, f'struct<{fields}, seal string>', '.seal')}, 1)",
    )


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value of any type."""
    return f"isnotnull({_reject_unquoted_inf(text, _parse_with_sentinels(text, 'string', ''))})"


def members(text: str) -> str:
    """Parse a JSON object into a map of tokens, or return null for any other input."""
    return _reject_unquoted_inf(
        text,
        f"get({_parse_with_sentinels(mark_strings(text), _TOKEN_MAP_TYPE, '.seal')}, 1)",
    )


def mark_strings(text: str) -> str:
    """Prefix the content of every JSON string in the text with the string marker."""
    return (
        f"""regexp_replace({text}, r'"{_STRING_TAIL_PATTERN}', '"{_STRING_MARKER}$1')"""
    )


def nested_members(token: str) -> str:
    """Parse an object token into a map of tokens, or return null if it is not an object."""
    return f"CASE WHEN startswith({token}, '{{') THEN from_json({token}, '{_TOKEN_MAP_TYPE}', {_PARSER_OPTIONS}) END"


def string_token(name: str) -> str:
    """Return the token for a constant string, such as an object key, as a Python value."""
    return f"{_STRING_MARKER}{name}"


def key(name: str) -> str:
    """Return the token for a constant string as a SQL literal."""
    return f"'{_STRING_MARKER}{name}'"


def get_member(token_map: str, key_token: str) -> str:
    """Return the token for the last occurrence of a key, or null if the key is missing."""
    reverse_index = f"int(array_position(reverse(map_keys({token_map})), {key_token}))"
    last_value = (
        f"coalesce(element_at(map_values({token_map}), -{reverse_index}), 'null')"
    )
    return f"CASE WHEN map_contains_key({token_map}, {key_token}) THEN {last_value} END"


def is_number(token: str) -> str:
    """Check whether a token is a number. SQL null, which represents JSON null in a token map, yields false."""
    return f"coalesce(ascii({token}) NOT IN {tuple(map(ord, _JSON_TYPE_BY_FIRST_CHAR))}, false)"


def kind(token: str) -> str:
    """Return the JSON type: ``string``, ``object``, ``array``, ``boolean``, ``null`` or ``number``; null if missing."""
    cases = " ".join(
        f"WHEN '{char}' THEN '{json_type}'"
        for char, json_type in _JSON_TYPE_BY_FIRST_CHAR.items()
    )
    return f"CASE WHEN isnotnull({token}) THEN CASE left({token}, 1) {cases} ELSE 'number' END END"


def token_text(token: str) -> str:
    """Return the content of a string token, or the JSON text of any other token, with markers removed."""
    unmarked = f"""regexp_replace({token}, r'"{_STRING_MARKER}?{_STRING_TAIL_PATTERN}', '"$1')"""
    return (
        f"if(startswith({token}, '{_STRING_MARKER}'), substr({token}, 2), {unmarked})"
    )


def _reject_unquoted_inf(text: str, parsed: str) -> str:
    """Return null if the text has an unquoted ``+INF``, ``-INF`` or ``+Infinity``, which the parser would accept."""
    contains_inf = f"contains({text}, 'INF') OR contains({text}, '+Infinity')"
    has_unquoted_inf = f"""regexp_replace({text}, r'"{_STRING_TAIL_PATTERN}', '') RLIKE 'INF|[+]Infinity'"""
    return f"CASE WHEN NOT (({contains_inf}) AND {has_unquoted_inf}) THEN {parsed} END"


def _parse_with_sentinels(text: str, data_type: str, sentinel_path: str) -> str:
    """Parse the array ``[sentinel, text, sentinel]``, returning null unless it has exactly those three elements.

    Input that contains multiple values or closes the array early displaces one of the sentinels.
    """
    sentinel = f'{{"seal":"{_SENTINEL}"}}' if sentinel_path else f'"{_SENTINEL}"'
    document = f"""concat('{{"items":[{sentinel},', {text}, ',{sentinel}]}}')"""
    parsed = f"from_json({document}, 'items array<{data_type}>, corrupt string', {_PARSER_OPTIONS})"
    sentinels_match = " AND ".join(
        f"get(parsed.items, {index}){sentinel_path} = '{_SENTINEL}'" for index in (0, 2)
    )
    is_valid = (
        f"parsed.corrupt IS NULL AND size(parsed.items) = 3 AND {sentinels_match}"
    )
    return f"get(filter(array({parsed}), parsed -> {is_valid}), 0).items"
