"""Tests for flattening JSON documents with an unknown schema."""

import json

from hypothesis import HealthCheck, Phase, given, settings

from ledgermart.documents.flatten import flatten_by_parent, flatten_by_path
from ledgermart.documents.jobs import flatten_full_path, flatten_users_wide
from ledgermart.documents.wide import flatten_wide
from tests import json_documents
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)

# Synthetic user profile.
PROFILE_JSON = """{
    "id": "u1", "active": true, "balance": -80.50, "photo": null, "settings": {},
    "card": {"name": "Shop", "place": {"lat": 3, "lng": 2}}, "days": [1, {"on": "é"}]
}"""


def table(spark, *documents):
    return spark.createDataFrame(list(enumerate(documents)), "n int, data string")


def collect_values_by_name(flat_df) -> dict:
    return dict(collect_sorted_rows(flat_df.drop("n")))


def test_flatten_by_path_names_leaves_by_full_path_without_shuffle(spark):
    flat_df = flatten_by_path(
        table(spark, PROFILE_JSON, "{}", "[1]", "{", None), ["n"], separator="/"
    )
    assert collect_values_by_name(flat_df) == {
        "id": "u1",
        "active": "true",
        "balance": "-80.50",
        "photo": None,
        "card/name": "Shop",
        "card/place/lat": "3",
        "card/place/lng": "2",
        "days": '[1,{"on":"é"}]',
    }
    assert "Exchange" not in get_physical_plan(flat_df)


def test_name_collision_uses_last_leaf_and_duplicate_key_keeps_first_position(spark):
    df = table(
        spark, '{"a_b": 1, "a": {"b": 2}}', '{"a": {"b": 1}, "a_b": 2, "a": {"b": 3}}'
    )
    assert_same_rows(flatten_by_path(df, ["n"]), [(0, "a_b", "2"), (1, "a_b", "2")])


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(documents=json_documents.documents())
def test_flatten_by_path_matches_python_reference(spark, documents):
    expected = []
    for row_id, document in enumerate(documents):
        members = list(json_documents.parse(document).items())
        while object_indices := [
            i for i, (_, value) in enumerate(members) if isinstance(value, dict)
        ]:
            i = object_indices[0]
            name, nested_object = members[i]
            members[i : i + 1] = [
                (f"{name}_{key}", value) for key, value in nested_object.items()
            ]
        leaf_values = {name: json_documents.to_text(value) for name, value in members}
        expected += [
            (row_id, name, text and str(text)) for name, text in leaf_values.items()
        ]
    assert_same_rows(flatten_by_path(table(spark, *documents), ["n"]), expected)


def test_flatten_by_path_handles_deep_and_wide_documents(spark):
    nested_arrays = "[" * 1500 + "1.0" + "]" * 1500
    deep_json = '{"a":' * 1500 + nested_arrays + "}" * 1500
    assert collect_values_by_name(flatten_by_path(table(spark, deep_json), ["n"])) == {
        "_".join("a" * 1500): nested_arrays
    }

    members = ",".join(f'"k{n}_x": 0, "k{n}": {{"x": {n}}}' for n in range(20_000))
    leaf_values = collect_values_by_name(
        flatten_by_path(table(spark, f"{{{members}}}"), ["n"])
    )
    assert leaf_values == {f"k{n}_x": str(n) for n in range(20_000)}


def test_flatten_by_parent_groups_leaves_by_immediate_parent(spark):
    assert collect_values_by_name(
        flatten_by_parent(table(spark, PROFILE_JSON), ["n"], top_prefix="top")
    ) == {
        "top.id": ("u1",),
        "top.active": ("true",),
        "top.balance": ("-80.50",),
        "top.photo": (None,),
        "card.name": ("Shop",),
        "place.lat": ("3",),
        "place.lng": ("2",),
        "top.days": ('[1,{"on":"é"}]',),
    }


def test_flatten_by_parent_appends_leaves_and_overwrites_with_objects(spark):
    df = table(
        spark,
        '{"p": {"p": {"x": 1}, "x": 2}}',
        '{"p": {"x": 1, "p": {"x": 2}}}',
        '{"a": {"p": {"x": 1}}, "b": {"p": {"x": 2}}}',
        '{"_": {"x": 1}, "x": null}',
    )
    expected = [
        (0, "p.x", "12"),
        (1, "p.x", "2"),
        (2, "p.x", "2"),
        (3, "_.x", ["1", None]),
    ]
    expected_rows = [(row_id, name, list(values)) for row_id, name, values in expected]
    assert_same_rows(flatten_by_parent(df, ["n"]), expected_rows)


def test_flatten_wide_infers_majority_type_and_preserves_mismatched_values(spark):
    df = table(
        spark,
        '{"count": 1, "flag": true, "never": null, "phone": "007", "size": 1}',
        '{"count": 2, "flag": false, "phone": "008", "size": 1e400}',
        '{"count": "many", "flag": 1, "phone": 9, "size": "2.5"}',
    )
    wide_df = flatten_wide(df, ["n"]).drop("n")

    non_string_dtypes = {
        name: dtype for name, dtype in wide_df.dtypes if dtype != "string"
    }
    assert non_string_dtypes == {"count": "bigint", "flag": "boolean", "size": "double"}
    expected = [
        (1, True, None, "007", 1.0, "{}"),
        (2, False, None, "008", None, '{"/size":"1e400"}'),
        (None, None, None, "9", 2.5, '{"/count":"many","/flag":"1"}'),
    ]
    assert_same_rows(wide_df, expected)


def test_flatten_wide_sanitizes_and_deduplicates_column_names(spark):
    wide_df = flatten_wide(
        table(spark, '{"a": {"b": 1}, "a.b": 2, "A B": 3, "n": 4}'), ["n"]
    )

    expected = {
        "n": 0,
        "A_B": 3,
        "a_b_2": 2,
        "a_b_3": 1,
        "n_2": 4,
        "other_leaves": "{}",
    }
    assert wide_df.first().asDict() == expected
    assert wide_df.schema["a_b_3"].metadata == {"comment": "/a/b"}


def test_flatten_wide_creates_a_column_for_every_path(spark):
    document = {f"key{i}": f"text{i}" for i in range(1500)}
    wide_df = flatten_wide(table(spark, json.dumps(document)), ["n"])
    assert wide_df.first().asDict() == {"n": 0, **document, "other_leaves": "{}"}


def test_flatten_by_path_handles_arbitrary_depth_with_prefix(spark):
    innermost = '{"x": {"gone": 1}, "y": "]}", "x": [[], {"z": 1.50}]}'
    deep_json = '{"a": ' * 20_000 + innermost + "}" * 20_000
    malformed = [
        deep_json[:-1],
        deep_json + "}",
        deep_json + "{}",
        deep_json.replace('"y":', '"y"'),
        deep_json[:-1] + "]",
    ]
    parent_path = "top" + ".a" * 20_000
    flat_df = flatten_by_path(
        table(spark, deep_json, *malformed), ["n"], ".", prefix="top"
    )
    assert_same_rows(
        flat_df,
        [(0, f"{parent_path}.x", '[[],{"z":1.50}]'), (0, f"{parent_path}.y", "]}")],
    )


def test_wide_profile_table_preserves_all_snapshots_and_values(spark, awkward_dir):
    wide_rows = collect_sorted_rows(flatten_users_wide(spark, awkward_dir))
    leaves_df = flatten_full_path(spark, awkward_dir, separator="\t").where(
        "value IS NOT NULL"
    )

    assert [(len(wide_rows),)] == fetch_sql_rows(
        awkward_dir, "SELECT count(*) FROM distinct_snapshots"
    )
    non_null_count = sum(value is not None for row in wide_rows for value in row[1:-1])
    assert (
        non_null_count + sum(len(json.loads(row[-1])) for row in wide_rows)
        == leaves_df.count()
    )
