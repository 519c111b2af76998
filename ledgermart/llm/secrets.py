"""Detect and redact credentials, using a random forest to filter out false positives.

A permissive regex extracts *candidates*: long runs of key-like characters and assigned values. The
forest classifies each one by its length, character class transitions, dictionary word coverage,
file path and surrounding keywords. The model is trained with MLlib and compiled to a single SQL
expression, so a scan runs in one pass in the JVM with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.columns import running_totals
from ledgermart.llm.documents import PassthroughColumns
from ledgermart.operators.shape import with_pushdown_barrier
from ledgermart.storage.workspace import materialize

CANDIDATE_PATTERN = r"""(?<![\w+/-])(?:(?<=[=:] ?["']?)[\w+/$<][!#-&(-+\--:<-~]{5,}+|[\w+/-]{16,}+={0,2})"""
CONTEXT_CHARS = 48
# Candidates have at least six characters, so this many always cover the context on one side.
_NEIGHBOURS = -(-CONTEXT_CHARS // 6)

# Keywords that indicate a credential, a harmless identifier or a placeholder, respectively.
SECRET_WORDS = "auth|bearer|credential|key|passw|private|pwd|secret|token"
HARMLESS_WORDS = (
    r"checksum|commit|digest|etag|hash|https?|(?<![a-z])id\b|md5|revision|sha|uuid"
)
PLACEHOLDERS = (
    "change",
    "dummy",
    "example",
    "here",
    "password",
    "redacted",
    "sample",
    "your",
)
# Prefixes of well-known providers' API keys and of JSON Web Tokens.
KEY_PREFIXES = "AIza|AKIA|ASIA|eyJ|gh[opsur]_|glpat-|sk[-_]|xox[abprs]-"
# Path patterns typical of example files and of real configuration, respectively.
SAMPLE_PATHS = "doc|example|fixture|readme|sample|test"
SETTINGS_PATHS = r"\.env|conf|credential|deploy|secret|setting"


@dataclass(frozen=True)
class SecretModel:
    """A trained secret classifier and its dictionary of known words.

    `votes` is a SQL expression for the fraction of trees that classify the `features` array as a
    secret.
    """

    dictionary: tuple[str, ...]
    votes: str


def find_common_words(docs: DataFrame, top_n: int = 1000) -> list[str]:
    """Return the `top_n` most frequent ASCII words of 3 to 12 letters across all documents."""
    words = docs.select(F.explode(F.split("text", "[^A-Za-z]+")).alias("word"))
    words = words.where("length(word) BETWEEN 3 AND 12")
    counts = words.groupBy(F.lower("word").alias("word")).count()
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(top_n).collect()
    ]


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 50_000,
    num_trees: int = 31,
) -> SecretModel:
    """Train a secret classifier on labelled findings.

    `findings` must have `value`, its `before` and `after` context, `path` and `is_secret`.

    Training uses a pseudo-random sample of at most `max_findings` distinct rows. Rows with no value
    or label are dropped, and other nulls are treated as empty strings. If no rows remain, the model
    classifies every candidate as a secret.
    """
    words = tuple(
        sorted({*dictionary, *PLACEHOLDERS}, key=lambda word: (-len(word), word))
    )
    columns = ["value", "before", "after", "path"]
    sample_df = materialize(
        findings.select(*columns, F.col("is_secret").cast("double").alias("label"))
        .where("value != '' AND label IS NOT NULL")
        .fillna("")
        .distinct()
        .orderBy(F.xxhash64(*columns), "label")
        .limit(max_findings)
    )
    if sample_df.isEmpty():
        return SecretModel(words, "1D")
    features = array_to_vector(_build_features(words, *map(F.col, columns)))
    train_df = materialize(sample_df.select("label", features.alias("features")))
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=10, seed=1).fit(
        train_df
    )
    tree_exprs = (
        _tree_as_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    )
    return SecretModel(words, f"({' + '.join(tree_exprs)}) / {num_trees}")


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, and add `n_candidates` and `findings`.

    Each finding has the secret's zero-based `start` and `length` in the original text, in code
    points, and the model's `score` (at least 0.5). `path` names the column holding the document's
    source path; null is treated as unknown.

    Texts are scanned in full regardless of length. Null and empty texts are returned unchanged with
    no findings. Null ids and duplicate rows get no special handling. Other columns are preserved
    unless they share a name with an output column. Empty input returns no rows.
    """
    passthrough = PassthroughColumns(docs)
    text = F.coalesce("text", F.lit(""))
    df = with_pushdown_barrier(
        passthrough.rows,
        {
            "values": F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0),
            "gaps": F.split(text, CANDIDATE_PATTERN),
            "path": (
                F.coalesce(passthrough.column(path), F.lit("")) if path else F.lit("")
            ),
        },
    )
    # Build contexts from these fragments; taking substrings would rescan the text per candidate.
    tail_sql = f"right(concat_ws('', get(values, at - 1), gap), {CONTEXT_CHARS})"
    head_sql = f"left(concat_ws('', gap, get(values, at)), {CONTEXT_CHARS})"
    df = with_pushdown_barrier(
        df,
        {
            "tails": F.expr(f"transform(gaps, (gap, at) -> {tail_sql})"),
            "heads": F.expr(f"transform(gaps, (gap, at) -> {head_sql})"),
        },
    )

    def add_context(value: Column, index: Column) -> Column:
        tails = (
            F.get("tails", index - offset) for offset in reversed(range(_NEIGHBOURS))
        )
        heads = (F.get("heads", index + 1 + offset) for offset in range(_NEIGHBOURS))
        before = F.right(F.concat_ws("", *tails), F.lit(CONTEXT_CHARS))
        after = F.left(F.concat_ws("", *heads), F.lit(CONTEXT_CHARS))
        return F.struct(
            value.alias("value"), before.alias("before"), after.alias("after")
        )

    features = F.transform(
        F.transform("values", add_context),
        lambda x: _build_features(
            model.dictionary, x.value, x.before, x.after, F.col("path")
        ),
    )
    segment_lengths = F.expr(
        "transform(values, (value, at) -> length(gaps[at]) + length(value))"
    )
    df = with_pushdown_barrier(
        df.withColumn("described", features),
        {
            "scores": F.expr(f"transform(described, features -> {model.votes})"),
            "ends": running_totals(segment_lengths),
        },
    )

    finding_sql = "struct(ends[at] - length(it) AS start, length(it) AS length, scores[at] AS score)"
    findings = F.expr(
        f"filter(transform(values, (it, at) -> {finding_sql}), it -> it.score >= 0.5)"
    )

    def redact_segment(gap: Column, index: Column) -> Column:
        output_value = F.when(F.get("scores", index) >= 0.5, mask).otherwise(
            F.get("values", index)
        )
        return F.concat_ws("", gap, output_value)

    redacted = F.when(
        F.isnotnull("text"), F.array_join(F.transform("gaps", redact_segment), "")
    )
    return passthrough.restore(
        df.withColumn("text", redacted),
        {"n_candidates": F.size("values"), "findings": findings},
    )


def _build_features(
    dictionary: Sequence[str],
    value: Column,
    before: Column,
    after: Column,
    path: Column,
) -> Column:
    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    def has_keyword(text: Column, keywords: str, suffix: str = "") -> Column:
        return text.rlike(f"(?i)(?:{keywords}){suffix}")

    unmatched_chars = F.regexp_replace(
        F.lower(value), "|".join(map(re.escape, dictionary)), ""
    )
    assignment_suffix = r"""\w*["']?\s?[=:]?\s?["']?$"""
    features = [
        F.length(value),
        *map(match_ratio, ("[0-9]", "[a-z]", "[A-Z]", "[0-9a-fA-F]", "[^0-9a-zA-Z]")),
        # Transition rates: character class changes, consonant to vowel, and repeated characters.
        match_ratio("[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+"),
        match_ratio("(?i)[a-z&&[^aeiou]][aeiou]"),
        match_ratio(r"(.)(?=\1)"),
        1 - F.length(unmatched_chars) / F.length(value),
        value.rlike(f"^(?:{KEY_PREFIXES})"),
        has_keyword(value, "|".join(PLACEHOLDERS)),
        has_keyword(path, SAMPLE_PATHS),
        has_keyword(path, SETTINGS_PATHS),
        *(
            has_keyword(before, words, assignment_suffix)
            for words in (SECRET_WORDS, HARMLESS_WORDS)
        ),
        *(
            has_keyword(F.concat_ws(" ", before, after), words)
            for words in (SECRET_WORDS, HARMLESS_WORDS)
        ),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _tree_as_sql(lines: Iterator[str]) -> str:
    """Convert the lines of an MLlib decision tree's debug string to a SQL expression.

    Lines have the form "If (feature 3 <= 0.5)", "Else (...)" or "Predict: 1.0".
    """
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_as_sql(lines)
    next(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {_tree_as_sql(lines)})"
