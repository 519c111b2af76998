"""Traverse JSON documents with an unknown schema and arbitrary nesting depth.

Spark expressions cannot recurse, and the variant type sorts keys and normalizes numbers, whereas
flattening needs the original key order and number formatting. Documents are therefore traversed in
Python, in Arrow batches; naming, comparing and counting their members is left to Spark.

A member is identified by its JSON Pointer (RFC 6901), such as /rating/stars. A *leaf* is any
non-object member, including an array. Input that is not exactly one JSON object returns null.
"""

import json
import re
import sys
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Number(str):
    """A JSON number stored as its original text."""

    __slots__ = ()


_encode = json.JSONEncoder(ensure_ascii=False).encode
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]')
_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    _Number: "number",
    bool: "boolean",
    type(None): "null",
}


def extract_leaves(text: Column) -> Column:
    """Return the leaves in document order, as structs of `pointer`, `kind` and `text`.

    `text` is the unescaped value for strings, null for JSON null, and compact JSON otherwise.
    A duplicate key within an object keeps its first position and its last value.
    """
    return F.arrow_udf(
        _extract_leaves_batch,
        "array<struct<pointer: string, kind: string, text: string>>",
    )(text)


def extract_structure(text: Column) -> Column:
    """Return a JSON object mapping each pointer to its type; equal structures give equal output."""
    return F.arrow_udf(_extract_structure_batch, "string")(text)


def unescape_key(segment: Column) -> Column:
    """Decode a JSON Pointer segment into the original key."""
    return F.replace(
        F.replace(segment, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
    )


def _extract_leaves_batch(texts: pa.Array) -> pa.Array:
    def collect_leaves(document: dict) -> list[tuple]:
        return [
            (
                _encode_utf8(pointer),
                _KINDS[type(value)],
                None if value is None else _encode_utf8(_text(value)),
            )
            for pointer, value in _walk_members(document)
            if type(value) is not dict
        ]

    leaf_type = pa.struct(dict.fromkeys(("pointer", "kind", "text"), pa.string()))
    return pa.array(
        [doc if doc is None else collect_leaves(doc) for doc in _parse(texts)],
        pa.list_(leaf_type),
    )


def _extract_structure_batch(texts: pa.Array) -> pa.Array:
    def serialize_structure(document: dict) -> str:
        kinds = {
            pointer: _KINDS[type(value)] for pointer, value in _walk_members(document)
        }
        return encoder.encode(kinds)

    encoder = json.JSONEncoder(
        sort_keys=True, separators=(",", ":"), check_circular=False
    )
    return pa.array(
        [doc if doc is None else serialize_structure(doc) for doc in _parse(texts)],
        pa.string(),
    )


def _build_decoder(**options: Any) -> json.JSONDecoder:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    number_hooks = {
        "parse_int": _Number,
        "parse_float": _Number,
        "parse_constant": reject_constant,
    }
    return json.JSONDecoder(**number_hooks, **options)


def _parse(texts: pa.Array) -> Iterator[dict | None]:
    decoder = _build_decoder()
    for text in texts.to_pylist():
        try:
            try:
                value = decoder.decode(text or "null")
            except RecursionError:
                value = _decode_without_recursion(text)
        except ValueError:
            value = None
        yield value if type(value) is dict else None


def _decode_without_recursion(text: str) -> Any:
    """Decode each container as it closes, using empty arrays as placeholders for nested ones."""
    decoder = _build_decoder(object_pairs_hook=tuple)
    stack = [([], [])]
    offset = 0

    def pop_container() -> Any:
        fragments, children = stack.pop()
        container, children = decoder.decode("".join(fragments)), iter(children)
        if type(container) is list:
            return [next(children) if item == [] else item for item in container]
        return {key: next(children) if item == [] else item for key, item in container}

    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("{", "["):
            stack[-1][0].append(text[offset : token.start()] + "[]")
            stack.append(([], []))
            offset = token.start()
        elif token[0] in ("}", "]") and len(stack) > 1:
            stack[-1][0].append(text[offset : token.end()])
            value, offset = pop_container(), token.end()
            stack[-1][1].append(value)
    if len(stack) > 1 or decoder.decode("".join(stack[0][0]) + text[offset:]) != []:
        raise ValueError("not exactly one JSON container")
    return value


def _walk_members(document: dict) -> Iterator[tuple[str, Any]]:
    pointer, stack = "", [(0, iter(document.items()))]
    while stack:
        parent_length, members = stack[-1]
        for key, value in members:
            pointer = (
                f"{pointer[:parent_length]}/{key.replace('~', '~0').replace('/', '~1')}"
            )
            yield pointer, value
            if type(value) is dict:
                stack.append((len(pointer), iter(value.items())))
                break
        else:
            stack.pop()


def _text(value: Any) -> str:
    return value if isinstance(value, str) else _to_compact_json(value)


def _to_compact_json(value: Any) -> str:
    """Serialize to JSON without whitespace, using a stack of (prefix, value, suffix) entries."""
    fragments, stack = [], [("", value, "")]
    while stack:
        prefix, value, suffix = stack.pop()
        if type(value) not in (dict, list) or not value:
            fragments += [
                prefix,
                value if type(value) is _Number else _encode(value),
                suffix,
            ]
            continue
        if type(value) is dict:
            brackets = "{}"
            children = [[f",{_encode(key)}:", item, ""] for key, item in value.items()]
        else:
            brackets = "[]"
            children = [[",", item, ""] for item in value]
        children[0][0] = prefix + brackets[0] + children[0][0].removeprefix(",")
        children[-1][2] = brackets[1] + suffix
        stack += reversed(children)
    return "".join(fragments)


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates with a question mark to match the JVM."""
    return text.encode(errors="replace")
