"""Tests for extracting typed fields from JSON. The malformed documents are synthetic."""

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from pyspark.errors import SparkRuntimeException

from ledgermart.documents.requested import summarize_conformance, requested_values
from ledgermart.operators.fields import (
    FieldSpec,
    extract_json_fields,
    build_field_specs,
    trace_field,
)
from ledgermart.sources.schemas import FIELD_SPECS_SCHEMA, TRANSACTIONS
from ledgermart.sources.tables import RawTables
from ledgermart.storage.workspace import save
from tests import json_documents
from tests.awkward_tables import UNREADABLE_DOCUMENTS
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows

STARS_FIELD = FieldSpec("stars", ("rating", "stars"), "float")


def table(spark, documents):
    return spark.createDataFrame([(text,) for text in documents], "data string")


def values(spark, documents, spec: FieldSpec) -> dict:
    return dict(
        collect_sorted_rows(extract_json_fields(table(spark, documents), [spec]))
    )


def test_field_is_null_unless_path_resolves_to_convertible_value(spark):
    expected = {
        '{"rating": {"stars": 4}}': 4.0,
        '{"r\\u0061ting": {"stars": " 4.5 "}}': 4.5,
        '{"rating": {"stars": null}}': None,
        '{"rating": {"stars": "five"}}': None,
        '{"rating": {"Stars": 4}}': None,
        '{"rating": [{"stars": 4}]}': None,
        '{"rating": "{\\"stars\\": 4}"}': None,
        '{"rating": 4}': None,
        "{}": None,
    }
    assert values(spark, expected, STARS_FIELD) == expected


def test_duplicate_key_uses_last_value(spark):
    expected = {
        '{"rating": {"stars": 1, "stars": 2}}': 2.0,
        '{"rating": 1, "rating": {"stars": 2}}': 2.0,
        '{"rating": {"stars": 1}, "rating": 2}': None,
        '{"rating": {"stars": 1}, "rating": {}}': None,
    }
    assert values(spark, expected, STARS_FIELD) == expected


def test_numbers_are_converted_from_original_text(spark):
    expected_ints = {
        '{"n": 1633051286.9}': 1633051286,
        '{"n": 1e3}': None,
        '{"n": 0.00001}': 0,
    }
    assert values(spark, expected_ints, FieldSpec("n", ["n"], "int")) == expected_ints

    expected_amounts = {
        '{"n": 1234567890123456.78}': "1234567890123456.78",
        '{"n": 1.005}': "1.01",
    }
    actual = values(spark, expected_amounts, FieldSpec("n", ["n"], "money"))
    assert {
        document: str(amount) for document, amount in actual.items()
    } == expected_amounts


@pytest.mark.parametrize(
    "paths",
    [[("a",), ("b", "a"), ("a.b", "a/~b", "")], [("a",), ("A",), ("a", "b"), ("é",)]],
    ids=["separate paths", "paths that overlap"],
)
@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(documents=json_documents.documents(repeats_below_top=False))
def test_extraction_matches_python_reference(spark, paths, documents):
    def resolve_path(document: str, path: tuple[str, ...]) -> str | None:
        value = json_documents.parse(document)
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        text = json_documents.to_text(value)
        return text and str(text)

    # Add copies of the documents with a member nested beyond Spark's parser depth limit.
    deep_prefix = '{"deep": ' + "[" * 1001 + "]" * 1001 + ", "
    documents += [
        doc.replace("{", deep_prefix, 1)
        for doc in documents[:40]
        if json_documents.parse(doc)
    ]
    specs = [FieldSpec(f"field_{i}", path) for i, path in enumerate(paths)]
    expected = [
        (document, *(resolve_path(document, path) for path in paths))
        for document in documents
    ]
    assert_same_rows(extract_json_fields(table(spark, documents), specs), expected)


def test_parses_large_and_deeply_nested_documents(spark):
    note = 'a "quoted" 1.50, ' * 20_000
    large_json = '{"n": 1.50, "note": "' + note.replace('"', '\\"') + '"}'
    deep_json = '{"deep": ' + '{"a": ' * 1500 + "1" + "}" * 1500 + ', "note": "after"}'
    specs = [FieldSpec("n", ["n"]), FieldSpec("note", ["note"])]
    result_df = extract_json_fields(table(spark, [large_json, deep_json]), specs).drop(
        "data"
    )
    assert_same_rows(result_df, [("1.50", note), (None, "after")])


def test_deeply_nested_member_does_not_affect_other_fields(spark):
    deep_json = '{"a": [' * 1100 + '1.50, "\\u00e9\\n"' + "]}" * 1100
    other_members = '"rating": 4, "n": 0, "n": 1.50, "e": 1e3, "s": "\\u00e9,}", "o": {"k": [null, true]}'
    specs = [STARS_FIELD, FieldSpec("e", ["e"], "int"), FieldSpec("k", ["o", "k"])]
    specs += [FieldSpec(key, [key]) for key in "ns"] + [
        FieldSpec("x", ["d", "x"], default="none")
    ]
    documents = [
        f'{{"d": {{"y": {value}, "x": null}}, {other_members}}}'
        for value in ("{}", deep_json)
    ]
    result_df = extract_json_fields(
        table(spark, [*documents, documents[1] + "}"]), specs
    ).drop("data")
    assert_same_rows(result_df, [(None, None, "[null,true]", "1.50", "é,}", None)] * 2)

    compact_json = deep_json.replace(" ", "").replace("\\u00e9", "é")
    assert [*values(spark, documents[1:], FieldSpec("y", ["d", "y"])).values()] == [
        compact_json
    ]


def test_rejects_document_with_forged_envelope_marker(spark):
    forged_json = '{"amount":5},{"ledgermart_envelope_marker":""}]} junk'
    assert extract_json_fields(
        table(spark, [forged_json]), TRANSACTIONS.fields
    ).isEmpty()


def test_plan_size_is_independent_of_spec_table_size(spark, tmp_path):
    log_df = spark.createDataFrame(
        [(1, '{"7": 7.5, "11999": 1}')], "event_id long, data string"
    )
    plan_sizes = []
    for count in (20, 12_000):
        specs_df = spark.range(count).selectExpr(
            "string(id) AS field_name",
            "'log' AS source_table",
            "array(string(id)) AS key_path",
            "'int' AS dtype",
        )
        result_df = requested_values(
            {"log": log_df}, save(specs_df, str(tmp_path / str(count)))
        )
        plan_sizes.append(get_physical_plan(result_df).count("("))
        totals_df = result_df.selectExpr("count(*)", "sum(int_value)")
        assert_same_rows(totals_df, [(count, 7 + count // 12_000)])
    assert plan_sizes[0] == plan_sizes[1]


def test_malformed_documents_follow_drop_flag_and_fail_modes(spark):
    malformed = [
        *UNREADABLE_DOCUMENTS,
        "{} {}",
        "{},{}",
        '[{"a": 1}]',
        '{"a": NaN}',
        '{"a": 1,}',
        '{1: "a"}',
    ]
    df = table(spark, [" {}\n", *malformed])

    assert_same_rows(extract_json_fields(df, [STARS_FIELD]), [(" {}\n", None)])
    expected_flagged = [
        (" {}\n", None, True),
        *((text, None, False) for text in malformed),
    ]
    assert_same_rows(
        extract_json_fields(df, [STARS_FIELD], on_unreadable="flag"), expected_flagged
    )
    with pytest.raises(SparkRuntimeException, match="not exactly one JSON object"):
        extract_json_fields(df, [STARS_FIELD], on_unreadable="fail").count()


def test_default_applies_to_missing_path_but_not_explicit_null(spark):
    expected = {
        "{}": -1.0,
        '{"rating": null}': -1.0,
        '{"rating": 3}': -1.0,
        '{"rating": {}, "stars": null}': -1.0,
        '{"rating": {"stars": null}}': None,
        '{"rating": {"st\\u0061rs" : null}}': None,
        '{"rating": {"stars": "x"}}': None,
    }
    assert (
        values(
            spark, expected, FieldSpec("stars", STARS_FIELD.path, "float", default=-1)
        )
        == expected
    )


def test_missing_required_field_raises_error_with_key_name(spark):
    required_spec = FieldSpec("stars", STARS_FIELD.path, "float", required=True)
    assert (
        extract_json_fields(
            table(spark, ['{"rating": {"stars": null}}', "{"]), [required_spec]
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="absent at key rating"):
        extract_json_fields(table(spark, ['{"stars": 4}']), [required_spec]).count()


def test_traces_and_classifies_field_lookups(spark):
    cases = [
        ('{"rating": {"stars": 4}}', "found", None, "converted"),
        ('{"rating": {"stars": null}}', "found", None, "json_null"),
        ('{"rating": {"stars": []}}', "found", None, "failed"),
        ('{"rating": {}}', "missing_key", "stars", "missing"),
        ('{"rating": null}', "not_object", "stars", "missing"),
        ("{}", "missing_key", "rating", "missing"),
    ]
    df = table(spark, [case[0] for case in cases])
    assert_same_rows(
        trace_field(df, STARS_FIELD).drop("stars"), [case[:3] for case in cases]
    )

    logs = {
        text: table(spark, [text]).selectExpr("*", "1 AS event_id")
        for text, *_ in cases
    }
    spec_rows = [(text, text, STARS_FIELD.path, "float") for text in logs]
    specs_df = spark.createDataFrame(spec_rows, FIELD_SPECS_SCHEMA)
    counts = {
        row.field_name: row for row in summarize_conformance(logs, specs_df).collect()
    }
    assert all(
        counts[text][outcome] == counts[text].documents == 1
        for text, *_, outcome in cases
    )


def test_extracted_field_overwrites_column_with_same_name(spark):
    df = spark.createDataFrame(
        [("old", '{"id": 7, "body": "b"}')], "ID string, body string"
    )
    specs = build_field_specs(
        {"id": {"path": ["id"], "dtype": "int"}, "body": {"path": ["body"]}}
    )
    assert extract_json_fields(df, specs, column="body").first().asDict() == {
        "id": 7,
        "body": "b",
    }


@pytest.mark.parametrize("path", [(), "rating.stars"])
def test_field_spec_rejects_empty_or_string_path(path):
    with pytest.raises(ValueError, match="list of keys"):
        FieldSpec("stars", path)


def test_filters_on_extracted_fields_do_not_reparse_json(spark, awkward_dir):
    typed_df = extract_json_fields(
        RawTables(spark, awkward_dir).transactions, TRANSACTIONS.fields
    )
    plan = get_physical_plan(
        typed_df.where("amount > 0 AND user_id IS NOT NULL AND operation = 'CREATE'")
    )

    assert plan.count("from_json") == get_physical_plan(typed_df).count("from_json")
    assert "EqualTo(operation,CREATE)" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan
