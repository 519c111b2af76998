"""Normalize JSON records in various chat and instruction layouts into canonical turns.

A record's *fingerprint* is a hash of its nested field paths, such as `messages[].role`, excluding
paths that no layout references. It selects the `Layout`, which declares how fields map to turns.
Only DataFrame operations are used, and records are never shuffled.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.joins import skew_safe_join
from ledgermart.operators.shape import with_pushdown_barrier
from ledgermart.storage.workspace import materialize

# Key columns that identify a conversation part in the output of `turns_from_rows`.
PART_KEYS = ("conv_id", "part", "in_parts")

# A token in a variant schema string: a type with an optional field name, or a closing bracket.
_SCHEMA_TOKEN = r"(?:(?:(?:`[^`]*+`)++|\w+): )?[A-Z_]+<?|>"


@dataclass(frozen=True)
class Turn:
    """A single turn built from the fields at `paths`, joined by a blank line.

    Only the first field is required. An `optional` turn has no required fields and is omitted when
    all of its fields are missing or null.
    """

    role: str
    paths: Sequence[str]
    optional: bool = False

    def fields(self) -> dict[str, bool]:
        """Map each field path to whether it is required."""
        return {
            path: path == self.paths[0] and not self.optional for path in self.paths
        }

    def turns(self, record: Column) -> Column:
        """Extract this turn as a single-element array, or an empty array if it is omitted."""
        values = [
            F.try_variant_get(record, f"$.{path}", "string") for path in self.paths
        ]
        text = F.concat_ws("\n\n", *(F.nullif(value, F.lit("")) for value in values))
        include_turn = F.coalesce(*values).isNotNull() | F.lit(not self.optional)
        return F.slice(
            F.array(make_turn(F.lit(self.role), text)), 1, include_turn.cast("int")
        )


@dataclass(frozen=True)
class Messages:
    """A message array at `path` with one turn per object; `roles` remaps the role names."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def fields(self) -> dict[str, bool]:
        """Map each field path to whether it is required."""
        return {f"{self.path}[].{name}": True for name in (self.role, self.text)}

    def turns(self, record: Column) -> Column:
        """Extract the record's messages as an array of turns."""

        def normalize_message(message: Column) -> Column:
            role = message[self.role]
            mapped_roles = (F.when(role == old, new) for old, new in self.roles.items())
            return make_turn(F.coalesce(*mapped_roles, role), message[self.text])

        schema = f"array<struct<`{self.role}`: string, `{self.text}`: string>>"
        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", schema), normalize_message
        )


Layout = Sequence[Turn | Messages]

_SYSTEM = Turn("system", ["system"], optional=True)
LAYOUTS: Mapping[str, Layout] = {
    "messages": [_SYSTEM, Messages("messages", "role", "content")],
    "speakers": [
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM,
        Turn("user", ["instruction", "input"]),
        Turn("assistant", ["output"]),
    ],
    "completion": [
        _SYSTEM,
        Turn("user", ["prompt"]),
        Turn("assistant", ["completion"]),
    ],
    "question": [
        _SYSTEM,
        Turn("user", ["question", "context"]),
        Turn("assistant", ["answer"]),
    ],
    "request_log": [
        Messages("request.messages", "role", "content"),
        Turn("assistant", ["response.message.content"]),
    ],
}


def normalize_turns(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Parse each JSON `record`, returning the `keys` columns, `fingerprint`, `layout` and `turns`.

    Turns are structs of `role` and `text`, with nulls replaced by empty strings. Records that are
    null, malformed or match no layout are retained with null `layout` and `turns`. Keys are passed
    through unchanged, other columns are ignored, and empty input returns no rows.
    """
    layout_by_fingerprint: dict[str, str] = {}
    for name, layout in layouts.items():
        for fingerprint in _layout_fingerprints(layout):
            if layout_by_fingerprint.setdefault(fingerprint, name) != name:
                raise ValueError(
                    f"layouts {name} and {layout_by_fingerprint[fingerprint]} look the same"
                )
    known_paths = sorted(
        {path for spec in chain(*layouts.values()) for path in spec.fields()}
    )

    df = with_pushdown_barrier(
        records.select(*keys, "record"), {"record": F.try_parse_json("record")}
    )
    paths = F.array_intersect(F.lit(known_paths), field_paths(F.col("record")))
    df = with_pushdown_barrier(
        df, {"fingerprint": F.sha2(F.array_join(paths, "\n"), 256)}
    )
    layout_lookup = F.create_map(*map(F.lit, chain(*layout_by_fingerprint.items())))
    turn_exprs = (
        F.when(
            F.col("layout") == name,
            F.concat(*(spec.turns(F.col("record")) for spec in layout)),
        )
        for name, layout in layouts.items()
    )
    return df.withColumn(
        "layout", F.try_element_at(layout_lookup, "fingerprint")
    ).select(*keys, "fingerprint", "layout", F.coalesce(*turn_exprs).alias("turns"))


def turns_from_rows(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into `PART_KEYS` and `turns`.

    Each `part` covers `turns_per_part` turn numbers, so long conversations are distributed across
    tasks. If a conversation extends beyond part 0, all of its rows are flagged `in_parts`.

    Null roles and texts are treated as empty. Rows are sorted by turn (nulls first), then by role
    and text; duplicates are preserved. Rows with a null id form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turns_df = df.select(
        "conv_id",
        F.expr(f"greatest(bigint(turn), 0) DIV {turns_per_part} AS part"),
        F.struct("turn", make_turn(F.col("role"), F.col("text")).alias("said")).alias(
            "numbered"
        ),
    )
    multipart_df = (
        turns_df.where("part > 0").selectExpr("conv_id", "true AS in_parts").distinct()
    )
    flagged_df = skew_safe_join(
        turns_df, materialize(multipart_df), ["conv_id"], "left"
    ).fillna({"in_parts": False})
    sorted_turns = F.sort_array(F.collect_list("numbered"))
    return flagged_df.groupBy(*PART_KEYS).agg(sorted_turns["said"].alias("turns"))


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    role, text = (F.coalesce(column, F.lit("")) for column in (role, text))
    return F.struct(role.alias("role"), text.alias("text"))


def field_paths(record: Column) -> Column:
    """Return all leaf field paths of a variant, using `[]` for array elements."""

    def consume_token(state: Column, token: Column) -> Column:
        parents = state["parents"]
        leaves = state["leaves"]
        name = F.regexp_extract(token, r"(?s)^`?(.*?)`?: [A-Z_]+<?$", 1)
        segment = F.when(token.contains(": "), F.concat(F.lit("."), name)).otherwise(
            "[]"
        )
        path = F.concat(F.try_element_at(parents, F.lit(-1)), segment)
        outer_parents = F.slice(parents, 1, F.size(parents) - 1)
        return (
            F.when(token == ">", state.withField("parents", outer_parents))
            .when(
                token.endswith("<"),
                state.withField("parents", F.array_append(parents, path)),
            )
            .otherwise(state.withField("leaves", F.array_append(leaves, path)))
        )

    tokens = F.regexp_extract_all(F.schema_of_variant(record), F.lit(_SCHEMA_TOKEN), 0)
    initial_state = F.expr("struct(array(''), array())").cast(
        "struct<parents: array<string>, leaves: array<string>>"
    )
    leaves = F.aggregate(tokens, initial_state, consume_token)["leaves"]
    return F.transform(leaves, lambda path: F.regexp_replace(path, r"^\[\]\.?", ""))


def _layout_fingerprints(layout: Layout) -> Iterator[str]:
    """Yield a fingerprint for each combination of the layout's optional fields."""
    fields = {
        path: required for spec in layout for path, required in spec.fields().items()
    }
    optional_paths = [path for path, required in fields.items() if not required]
    for count in range(len(optional_paths) + 1):
        for omitted in combinations(optional_paths, count):
            yield hashlib.sha256(
                "\n".join(sorted(fields.keys() - omitted)).encode()
            ).hexdigest()
