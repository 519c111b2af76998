"""Format conversations as training text with a loss mask, and parse them back.

Control strings in message content are reversibly escaped to prevent turn injection. Only DataFrame
operations are used, and formatting requires no shuffle. The parts of a long conversation are
formatted independently; concatenating them in part order gives the full text.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.chat_layouts import LAYOUTS, Layout, normalize_turns, make_turn
from ledgermart.llm.columns import running_totals
from ledgermart.operators.shape import with_pushdown_barrier

LOSS_ROLE = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit each turn: `<s>[INST]role[/INST]text</s>`.

    In roles and texts, "&" and the first character of each control string are escaped as numeric
    character references, such as "&#38;".
    """

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        first_chars = {token[:1] for token in tokens}
        tail_chars = set("".join(token[1:] for token in tokens))
        has_prefix_conflict = any(a.startswith(b) for a, b in permutations(tokens, 2))
        if (
            has_prefix_conflict
            or first_chars & (tail_chars | set("&#;0123456789"))
            or "&" in tail_chars
        ):
            raise ValueError(
                "control strings must not be able to overlap each other or an escape"
            )

    def escape(self, text: Column) -> Column:
        """Escape ampersands and control strings in the text."""
        for raw, escaped in self._escapes():
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (token, f"&#{ord(token[0])};{token[1:]}") for token in ("&", *astuple(self))
        ]


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Mapping[str, Layout] = LAYOUTS,
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Format each JSON `record`, returning the `keys` columns, `layout`, `text` and `loss_spans`.

    The spans define the loss mask: the zero-based `start` and the `length` of each assistant turn's
    content, in code points of `text`. Null roles and texts are treated as empty. Records that are
    null, malformed or match no layout are retained with null outputs. Rows are formatted
    independently of their keys. Other columns are ignored, and empty input returns no rows.
    """

    def format_turn(turn: Column) -> Column:
        prefix = F.lit(template.turn_start + template.role_start)
        role_end = F.lit(template.role_end)
        return F.struct(
            F.concat(prefix, template.escape(turn["role"]), role_end).alias("head"),
            F.concat(template.escape(turn["text"]), F.lit(template.turn_end)).alias(
                "body"
            ),
            (turn["role"] == LOSS_ROLE).alias("learned"),
        )

    def build_loss_span(turn: Column, end_offset: Column) -> Column:
        size = F.length(turn["body"]).cast("long")
        span_fields = (end_offset - size).alias("start"), (
            size - len(template.turn_end)
        ).alias("length")
        return F.when(turn["learned"], F.struct(*span_fields))

    normalized_df = normalize_turns(records, layouts, keys)
    df = with_pushdown_barrier(
        normalized_df, {"framed": F.transform("turns", format_turn)}
    )
    turn_texts = F.transform(
        "framed", lambda turn: F.concat(turn["head"], turn["body"])
    )
    end_offsets = running_totals(F.transform(turn_texts, F.length))
    return df.select(
        *keys,
        "layout",
        F.array_join(turn_texts, "").alias("text"),
        F.array_compact(F.zip_with("framed", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def merge_conversation_parts(formatted_df: DataFrame) -> DataFrame:
    """Merge each conversation's parts into one row of `conv_id`, `layout`, `text` and `loss_spans`.

    Intended for consumers that need a conversation as a single value, which must be under 2 GB.
    Only conversations flagged `in_parts` are shuffled; they use the layout of their first part.
    """

    def shift_spans(spans: Column, offset: Column) -> Column:
        return F.transform(
            spans, lambda span: span.withField("start", offset + span["start"])
        )

    parts = F.sort_array(
        F.collect_list(F.struct("part", "layout", "text", "loss_spans"))
    )
    grouped_df = (
        formatted_df.where("in_parts").groupBy("conv_id").agg(parts.alias("parts"))
    )
    lengths = F.transform("parts.text", F.length)
    start_offsets = F.zip_with(
        running_totals(lengths), lengths, lambda end, length: end - length
    )
    merged_df = grouped_df.select(
        "conv_id",
        F.get("parts.layout", 0).alias("layout"),
        F.array_join("parts.text", "").alias("text"),
        F.flatten(F.zip_with("parts.loss_spans", start_offsets, shift_spans)).alias(
            "loss_spans"
        ),
    )
    return formatted_df.where("NOT in_parts").select(merged_df.columns).union(merged_df)


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse `format_chats` output, adding `turns` and `learned` (the text in the loss spans)."""

    def parse_turn(turn_text: Column) -> Column:
        role, text = (
            F.substring_index(turn_text, template.role_end, side) for side in (1, -1)
        )
        role = F.substring_index(role, template.role_start, -1)
        return make_turn(template.unescape(role), template.unescape(text))

    def extract_span_text(span: Column) -> Column:
        start, length = ((4 * span[field]).cast("int") for field in ("start", "length"))
        span_bytes = F.substring("utf32", start + 1, length)
        # Prepend a byte order mark so that a leading U+FEFF in the text is not consumed as one.
        return template.unescape(
            F.decode(F.concat(F.unhex(F.lit("0000FEFF")), span_bytes), "UTF-32")
        )

    turn_texts = F.filter(
        F.split("text", re.escape(template.turn_end)), lambda x: x != ""
    )
    # UTF-32 uses four bytes per code point, so spans can be sliced without scanning the text.
    df = with_pushdown_barrier(formatted_df, {"utf32": F.encode("text", "UTF-32")})
    return df.withColumns(
        {
            "turns": F.transform(turn_texts, parse_turn),
            "learned": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    ).drop("utf32")


def compute_chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of `parse_chats` output to audit an export against its source."""
    transcript = F.expr(
        r"array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), '')"
    )
    return parse_chats(formatted_df, template).select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "layout",
    )
