"""Test that the random forest classifies unseen findings and that only secrets are redacted."""

import string

import pytest

from ledgermart.llm.secrets import (
    SecretModel,
    find_common_words,
    fit_secret_model,
    scan_secrets,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    Prose,
    documents,
    sort_rows,
    make_edge_case_rows,
)

FINDINGS_SCHEMA = (
    "before string, value string, after string, path string, is_secret boolean"
)
WORDS = "account balance customer ledger monthly payment report total".split()


def make_synthetic_finding(gen: Prose) -> tuple:
    """Generate a labeled finding. All credentials in these tests are random, synthetic values."""

    def make_random_string(alphabet):
        return "".join(gen.choices(alphabet, k=gen.randint(20, 40)))

    hexadecimal = make_random_string("0123456789abcdef")
    alphanumeric = make_random_string(string.ascii_letters + string.digits)
    prefix, value, path, is_secret = gen.choice(
        [
            ('token = "', hexadecimal, "app/main.py", True),
            ("commit ", hexadecimal, "app/main.py", False),
            ("api_key=", alphanumeric, "deploy/.env", True),
            ("api_key=", alphanumeric, "docs/example.md", False),
            ("", f"ghp_{alphanumeric}", "app/main.py", True),
            ('token = "', "".join(gen.choices(WORDS, k=4)), "app/main.py", False),
        ]
    )
    return (
        f"é😀 {gen.choice(WORDS)} {prefix}",
        value,
        f" {gen.choice(WORDS)}\n",
        path,
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    gen = Prose(10)
    findings = [make_synthetic_finding(gen) for _ in range(600)]
    findings += [
        findings[0],
        (None, None, None, None, True),
        (None, "abcdefgh", None, None, None),
    ]
    return fit_secret_model(spark.createDataFrame(findings, FINDINGS_SCHEMA), WORDS)


def test_redacts_unseen_secrets_without_false_positives(spark, model):
    gen, rows, expected = Prose(11), [], []
    for doc_id, path in enumerate(
        ["app/main.py", "deploy/.env", "docs/example.md"] * 10
    ):
        text, redacted, spans = "", "", []
        findings = [
            finding
            for finding in (make_synthetic_finding(gen) for _ in range(doc_id))
            if finding[3] == path
        ]
        for before, value, after, _, is_secret in findings:
            spans += [(len(text + before), len(value))] * is_secret
            text += before + value + after
            redacted += before + ("***" if is_secret else value) + after
        rows.append((doc_id, text, path))
        expected.append((redacted, len(findings), spans))
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, file string")
    scanned_df = scan_secrets(docs_df, model, path="file", mask="***")
    assert [
        (row.text, row.n_candidates, [finding[:2] for finding in row.findings])
        for row in scanned_df.orderBy("doc_id").collect()
    ] == expected
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_key_name_provides_context_even_when_it_is_a_candidate(spark, model):
    # The credential is synthetic test data.
    value = "9f3c07b1e84a52d6c0b7f19e3a6d4c28"
    prefixes = [
        'GITHUB_CLIENT_SECRET = "',
        "GITHUB_CLIENT_SECRET=",
        "DATABASE_PASSWORD=",
    ]
    prefixes += ["LAST_DEPLOYED_COMMIT="]
    rows = [
        (i, f"total {prefix}{value} report", "app/main.py")
        for i, prefix in enumerate(prefixes)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, file string")
    actual = scan_secrets(docs_df, model, path="file").orderBy("doc_id").collect()
    assert [value in row.text for row in actual] == [False, False, False, True]


def test_context_window_spans_48_characters_across_other_candidates(spark):
    keyword_proximity_model = SecretModel(("word",), "features[16]")
    # The values are synthetic test data.
    values = " :111111" * 5
    texts = [f"pwd{' ' * padding}{values} :222222" for padding in (3, 4)]
    texts += [f":222222{values}{' ' * padding}pwd" for padding in (5, 6)]
    scanned_df = scan_secrets(
        documents(spark, enumerate(texts)), keyword_proximity_model
    )
    actual = [
        (row.n_candidates, "222222" in row.text)
        for row in scanned_df.sort("doc_id").collect()
    ]
    assert actual == [(6, False), (6, True)] * 2


def test_edge_case_rows_and_passthrough_columns_are_unchanged(spark, model):
    rows = [row for row in make_edge_case_rows(Prose(12)) if len(row[1] or "") < 10]
    rows += [(1, "just words " * 100_000)] * 2
    actual = scan_secrets(documents(spark, rows), model).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert all(row.findings == [] and row.n_candidates == 0 for row in actual)
    assert all(
        actual[0][name] == name for name in CONFLICTING_COLUMNS if name != "findings"
    )


def test_untrained_model_redacts_every_candidate(spark):
    untrained_model = fit_secret_model(spark.createDataFrame([], FINDINGS_SCHEMA), [])
    scanned_df = scan_secrets(documents(spark, [(1, "pin=123456")]), untrained_model)
    assert scanned_df.first().text == "pin=[SECRET]"
    assert scan_secrets(documents(spark, []), untrained_model).isEmpty()


def test_common_words_are_sorted_by_frequency_then_alphabetically(spark):
    docs_df = documents(spark, [(1, "Two two, one a a a"), (2, None), (3, "also")])
    assert find_common_words(docs_df, 2) == ["two", "also"]
