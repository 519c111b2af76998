"""Hypothesis strategies for JSON text with duplicate keys and unusual literals and whitespace."""

import json

from hypothesis import strategies as st

KEYS = ["a", "b", "A", "a_b", "a.b", "a/~b", "", "é"]
NUMBERS = [
    "0",
    "-0",
    "7",
    "1.50",
    "4.5",
    "1e3",
    "1E+400",
    "0.00001",
    "1633051286.5",
    "1" * 25,
]
TEXTS = [
    "",
    "x",
    "12.5",
    " 3 ",
    ":",
    "1:",
    "{}",
    '{"a":1}',
    'q"\\',
    "two\nlines",
    "😀",
    "null",
]

_whitespace = st.sampled_from(["", "", " ", "\n\t"])


def _strings(choices: list[str]) -> st.SearchStrategy[str]:
    return st.builds(json.dumps, st.sampled_from(choices), ensure_ascii=st.booleans())


def _objects(
    values: st.SearchStrategy[str], repeat_keys: bool
) -> st.SearchStrategy[str]:
    def serialize_object(members: list[tuple[str, str]], padding: str) -> str:
        return (
            "{"
            + ",".join(
                f"{padding}{key}{padding}:{padding}{value}" for key, value in members
            )
            + "}"
        )

    key_fn = None if repeat_keys else lambda member: json.loads(member[0])
    members = st.lists(st.tuples(_strings(KEYS), values), max_size=6, unique_by=key_fn)
    return st.builds(serialize_object, members, _whitespace)


def documents(repeats_below_top: bool = True) -> st.SearchStrategy[list[str]]:
    """Return a strategy for lists of JSON objects nested up to three levels deep."""
    scalars = st.sampled_from([*NUMBERS, "null", "true"]) | _strings(TEXTS)
    leaves = scalars | st.lists(scalars, max_size=3).map(
        lambda items: f"[{', '.join(items)}]"
    )
    nested_objects = _objects(
        leaves | _objects(leaves, repeats_below_top), repeats_below_top
    )
    return st.lists(
        _objects(leaves | nested_objects, repeat_keys=True), min_size=20, max_size=40
    )


class RawNumber(str):
    """A JSON number stored as its original literal text."""


def parse(document: str) -> dict:
    """Parse a JSON document, preserving numeric literals as `RawNumber` strings."""
    return json.loads(document, parse_int=RawNumber, parse_float=RawNumber)


def to_text(value, quote: bool = False) -> str | None:
    """Serialize a value as compact JSON, passing strings and None through unless `quote` is set."""
    if isinstance(value, dict):
        members = (
            f"{to_text(key, True)}:{to_text(child, True)}"
            for key, child in value.items()
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(to_text(item, True) for item in value) + "]"
    if isinstance(value, RawNumber) or (not quote and isinstance(value, str | None)):
        return value
    return json.dumps(value, ensure_ascii=False)
