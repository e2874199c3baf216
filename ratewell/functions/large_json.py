"""Fallback parser for JSON that exceeds the JVM parser's size limits.

The JVM parser fails on very long numbers, keys or strings and on deep nesting anywhere in a document. Only long
inputs that it rejects are sent to Python in Arrow batches, where they are parsed without those limits.
"""

import json
import re
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Input of up to this many bytes cannot exceed any of the JVM parser's limits.
_ALWAYS_WITHIN_LIMITS = 1000

_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null|NaN|-?Infinity)
        | (?P<sign>[\[\]{}:,]))""",
    re.VERBOSE,
)
_VALUE = {"string", "scalar", "[", "{"}
_CLOSERS = {"[": "]", "{": "}"}
_MEMBERS = pa.map_(pa.string(), pa.string())


def reparse_members(rejected_text: Column, nested: str) -> Column:
    """Return a struct of ``is_json``, top-level ``members`` and the members under ``nested``; null for short input.

    As with ``from_json``, strings are decoded, JSON null becomes null, and other values are returned as JSON text.
    """

    def parse(text: str) -> dict:
        is_json, members = split_members(text)
        nested_members = split_members((members or {}).get(nested, ""))[1]
        return {
            "is_json": is_json,
            "members": _decode_members(members),
            "nested": _decode_members(nested_members),
        }

    return_type = pa.struct(
        [("is_json", pa.bool_()), ("members", _MEMBERS), ("nested", _MEMBERS)]
    )
    return _apply_to_long_texts(parse, return_type, rejected_text)


def project_json_object(
    rejected_text: Column, field_types: Mapping[str, str]
) -> Column:
    """Return a JSON object with only the keys in ``field_types``, or null for short input or invalid JSON.

    A non-string value in a field declared as ``string`` is converted to a string containing its JSON text.
    """

    def project(text: str) -> str | None:
        is_json, members = split_members(text)
        fields = {
            key: value for key, value in (members or {}).items() if key in field_types
        }
        fields |= {
            key: json.dumps(value)
            for key, value in _decode_members(fields).items()
            if field_types[key] == "string"
        }
        return (
            "{" + ",".join(f'"{key}":{value}' for key, value in fields.items()) + "}"
            if is_json
            else None
        )

    return _apply_to_long_texts(project, pa.string(), rejected_text)


def split_members(text: str) -> tuple[bool, dict[str, str] | None]:
    """Return whether the text is a single JSON value and, for an object, the raw JSON of each key's last value."""
    members = {} if text.lstrip().startswith("{") else None
    stack = []
    expected = _VALUE
    pos = 0
    key = ""
    value_start = 0
    while token := _TOKEN.match(text, pos):
        token_type = token["sign"] or token.lastgroup
        pos = token.end()
        token_type = (
            "name" if token_type == "string" and "name" in expected else token_type
        )
        if token_type not in expected:
            break
        if token_type in _CLOSERS:
            stack.append(_CLOSERS[token_type])
            expected = {"name", "}"} if token_type == "{" else {*_VALUE, "]"}
        elif token_type == "name":
            key = token["string"] if len(stack) == 1 else key
            expected = {":"}
        elif token_type == ":":
            value_start = pos if len(stack) == 1 else value_start
            expected = _VALUE
        elif token_type == ",":
            expected = {"name"} if stack[-1] == "}" else _VALUE
        else:
            if token_type in _CLOSERS.values():
                stack.pop()
            if not stack:
                return (False, None) if text[pos:].strip(" \t\r\n") else (True, members)
            if stack == ["}"]:
                members[_decode_json_string(key)] = text[value_start:pos].lstrip()
            expected = {",", stack[-1]}
    return False, None


def _decode_members(members: dict[str, str] | None) -> dict[str, str | None] | None:
    def decode_value(value: str) -> str | None:
        return (
            _decode_json_string(value)
            if value.startswith('"')
            else None if value == "null" else value
        )

    return members and {key: decode_value(value) for key, value in members.items()}


def _decode_json_string(string: str) -> str:
    """Decode a JSON string literal, replacing unpaired surrogates with ``?`` to match the JVM."""
    return json.loads(string).encode(errors="replace").decode()


def _apply_to_long_texts(
    parse_fn: Callable[[str], object], kind: pa.DataType, text: Column
) -> Column:
    @F.arrow_udf(from_arrow_type(kind))
    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                raw and parse_fn(raw.decode(errors="replace"))
                for raw in texts.to_pylist()
            ],
            kind,
        )

    # Mark the UDF as nondeterministic so Spark does not duplicate it, and the upstream parsing, into filters.
    return parse_batch.asNondeterministic()(
        F.when(F.octet_length(text) > _ALWAYS_WITHIN_LIMITS, text).cast("binary")
    )
