"""Strict, lossless JSON parsing using Spark's built-in parser.

By default, `from_json` ignores trailing text, normalizes numbers (1.50 becomes 1.5) and does not
distinguish the string "{}" from the object {}. Two workarounds address this:

* Each document is wrapped in an *envelope* that ends with a random marker. The marker is parsed at
  the expected position only if the document is exactly one JSON value.
* Scalars are *tagged* before parsing: the number 1.50 becomes the string "1.50:" and the string
  "abc" becomes ":abc". The first character of a tagged value then identifies its type.

`from_json` can validate and skip values of any depth, but cannot return those nested over 1,000
levels. Objects that may exceed this limit are split by tracking bracket depth instead, which gives
the same result.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ledgermart.functions.arrays import let

FOUND = "found"
MISSING_KEY = "missing_key"
NOT_OBJECT = "not_object"

_MEMBERS = MapType(StringType(), StringType())
_MARKER = f"m{uuid4().hex[-15:]}"
_END = f'{{"{_MARKER}":""}}'
_ERROR = "ledgermart_envelope_error"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# String and number syntax as defined by RFC 8259.
_CHARACTERS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_SCALAR = (
    rf'\G(?<before>(?:[^"\d-]++|"{_CHARACTERS}"\s*+:)*+)'
    rf'(?:(?<number>{NUMBER})(?!\s*+:)|(?<quote>")(?<text>{_CHARACTERS})")'
)
_NEXT_TAGGED_SCALAR = (
    rf'\G(?<before>(?:[^"]++|"{_CHARACTERS}":)*+)'
    rf'(?:"(?<number>{NUMBER}):"|(?<quote>"):(?<text>{_CHARACTERS})")'
)
_STRING = rf'"{_CHARACTERS}"'
_DEEP_NESTING_HINT = r"\A(?:[^\[{]*+[\[{]){900}+"


def parse_enveloped(text: Column, schema: DataType) -> Column:
    """Wrap a document in an envelope and parse it with `schema`; use `unwrap` to extract it."""
    if isinstance(schema, StructType):
        schema = StructType([*schema.fields, StructField(_MARKER, StringType())])
    envelope_schema = (
        StructType().add(_MARKER, ArrayType(schema)).add(_ERROR, StringType())
    )
    wrapped = F.concat(F.lit(f'{{"{_MARKER}":['), text, F.lit(f",{_END}]}}"))
    return F.from_json(wrapped, envelope_schema, _STRICT)


def unwrap(envelope: Column) -> Column:
    """Return the parsed document, or null unless it was one JSON object matching the schema."""
    content = envelope[_MARKER]
    is_valid = envelope[_ERROR].isNull() & F.get(content, 1)[_MARKER].isNotNull()
    return F.when(is_valid, F.get(content, 0))


def is_json_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    # Only a single value is valid both as an object member's value and as an array's contents.
    return _is_object(F.concat(F.lit('{"":'), text, F.lit("}"))) & _is_object(
        F.concat(F.lit('{"":['), text, F.lit("]}"))
    )


def look_up(text: Column, paths: Column) -> Column:
    """Resolve an array of key paths in a document, or return null if it is not a JSON object.

    Returns one struct per path with its `status` (FOUND, MISSING_KEY or NOT_OBJECT), the
    `failed_key` and the value's `text`. For duplicate keys, the last value is used.
    """

    def look_up_tagged(tagged: Column) -> Column:
        def resolve_paths(members: Column) -> Column:
            is_valid = F.when(
                _may_be_deeply_nested(tagged), _is_object(text)
            ).otherwise(members.isNotNull())
            return F.when(
                is_valid,
                F.transform(paths, lambda path: _resolve_path(tagged, members, path)),
            )

        root_members = F.map_entries(let(parse_enveloped(tagged, _MEMBERS), unwrap))
        return let(F.when(~_may_be_deeply_nested(tagged), root_members), resolve_paths)

    return let(F.ltrim(_tag_scalars(text), F.lit(" \t\r\n")), look_up_tagged)


def _is_object(text: Column) -> Column:
    return let(parse_enveloped(text, StructType()), unwrap).isNotNull()


def _may_be_deeply_nested(text: Column) -> Column:
    return (F.octet_length(text) > 1800) & text.rlike(_DEEP_NESTING_HINT)


def _tag_scalars(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_SCALAR, '${before}"${number}:${text}"')


def _untag_value(tagged: Column) -> Column:
    """Untag strings to plain text and other values to compact JSON, keeping number formatting."""
    untagged = F.regexp_replace(
        tagged, _NEXT_TAGGED_SCALAR, "${before}${number}${quote}${text}${quote}"
    )
    return (
        F.when(tagged.startswith(":"), F.substr(tagged, F.lit(2)))
        .when(tagged.endswith(":"), F.substring_index(tagged, ":", 1))
        .when(tagged.contains("\\uD"), _unescape_surrogate_pairs(untagged))
        .otherwise(untagged)
    )


def _parse_members(tagged_object: Column) -> Column:
    """Parse an object into `key`/`value` entries, preserving document order and duplicate keys."""
    members = F.map_entries(F.from_json(tagged_object, _MEMBERS, _STRICT))
    return F.when(
        _may_be_deeply_nested(tagged_object), _split_members(tagged_object)
    ).otherwise(members)


def _split_members(tagged_object: Column) -> Column:
    """Split a valid object of any depth at top-level commas, as a fallback for `_parse_members`."""

    def scan_token(state: Column, token: Column) -> Column:
        position = state["at"] + 1
        depth = state["depth"]
        boundaries = state["cuts"]
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        boundaries = F.when(
            (depth == 1) & token.isin(",", "}"), F.array_append(boundaries, position)
        ).otherwise(boundaries)
        return F.struct(
            position.alias("at"),
            (depth + depth_delta).alias("depth"),
            boundaries.alias("cuts"),
        )

    def split_tokens(tokens: Column) -> Column:
        def parse_member(start: Column, end: Column) -> Column:
            key, value_token = (
                F.try_element_at(tokens, start + offset) for offset in (1, 3)
            )
            raw_value = F.array_join(F.slice(tokens, start + 3, end - start - 3), "")
            value = F.when(value_token.startswith('"'), _unquote(value_token)).when(
                value_token != "null", raw_value
            )
            entry = F.struct(_unquote(key).alias("key"), value.alias("value"))
            return F.when(end > start + 1, entry)

        def build_members(state: Column) -> Column:
            boundaries = state["cuts"]
            return F.array_compact(
                F.zip_with(
                    boundaries, F.slice(boundaries, 2, F.size(boundaries)), parse_member
                )
            )

        initial_state = F.expr("(0, 0, array(1))").cast(
            "struct<at: int, depth: int, cuts: array<int>>"
        )
        return F.aggregate(tokens, initial_state, scan_token, build_members)

    tokens = F.regexp_extract_all(tagged_object, F.lit(rf"{_STRING}|\w++|\S"), 0)
    return let(F.transform(tokens, _normalize_string_escapes), split_tokens)


def _unquote(json_string: Column) -> Column:
    return F.parse_json(json_string).cast("string")


def _last_entry(members: Column, key: Column) -> Column:
    matches = F.filter(members, lambda entry: entry["key"] == key)
    return F.try_element_at(matches, F.lit(-1))


def _resolve_path(tagged: Column, root_members: Column, path: Column) -> Column:
    """Resolve one key path, reusing `root_members` if non-null to avoid reparsing the document."""
    null_string = F.lit(None).cast("string")

    def make_state(
        status: str, failed_key: Column, value: Column, is_root: bool = False
    ) -> Column:
        return F.struct(
            F.lit(status).alias("status"),
            failed_key.alias("failed_key"),
            value.alias("value"),
            F.lit(is_root).alias("at_top"),
        )

    def resolve_key(state: Column, key: Column) -> Column:
        def descend(entry: Column) -> Column:
            child_state = make_state(FOUND, null_string, entry["value"])
            return F.when(
                entry.isNull(), make_state(MISSING_KEY, key, null_string)
            ).otherwise(child_state)

        members = F.coalesce(
            F.when(state["at_top"], root_members), _parse_members(state["value"])
        )
        return (
            F.when(state["status"] != FOUND, state)
            .when(
                state["value"].startswith("{"), let(_last_entry(members, key), descend)
            )
            .otherwise(make_state(NOT_OBJECT, key, null_string))
        )

    def build_result(state: Column) -> Column:
        return F.struct(
            state["status"].alias("status"),
            state["failed_key"].alias("failed_key"),
            F.when(~state["at_top"], _untag_value(state["value"])).alias("text"),
        )

    return F.aggregate(
        path,
        make_state(FOUND, null_string, tagged, is_root=True),
        resolve_key,
        build_result,
    )


def _unescape_surrogate_pairs(text: Column) -> Column:
    """Unescape the surrogate pairs that `from_json` escapes inside arrays and objects."""
    tokens = F.regexp_extract_all(text, F.lit(rf'{_STRING}|[^"]++'), 0)
    return F.array_join(F.transform(tokens, _normalize_string_escapes), "")


def _normalize_string_escapes(token: Column) -> Column:
    """Remove unnecessary escapes from a string token; return other tokens unchanged."""
    has_escapes = token.startswith('"') & token.contains("\\")
    return F.when(has_escapes, F.to_json(F.parse_json(token))).otherwise(token)
