"""Tests for reading CSV exports and file deliveries."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from ledgermart.sources import csv_splits
from ledgermart.sources.csv_files import scan_csv, write_csv
from ledgermart.sources.deliveries import parse_file_records
from ledgermart.sources.jobs import csv_scan_files
from ledgermart.sources.tables import RawTables
from tests.comparison import assert_same_rows, get_physical_plan

VALUES = [
    *(None, "plain", " padded ", "#1", "a,b", '"', '""', 'say "hi"', "back\\", "ژو 😀"),
    *(
        "two\nlines",
        "\n",
        "a\n\nb",
        'a\n"b",c\nd',
        "cr\r\nlf",
        "lone\rreturn",
        '{\n "a": "b"\n}',
    ),
]
# Raw file contents and their expected rows. Some files are intentionally malformed.
EDGE_CASE_FILES = {
    "stray quote": (
        'n,v\n1,Tab 7"\n2,A3\n3,"x"\n',
        [("1", 'Tab 7"'), ("2", "A3"), ("3", "x")],
    ),
    "quoted CRLF": ('n,v\r\n1,"a\r\nb"\r\n2,"\r"\r\n', [("1", "a\r\nb"), ("2", "\r")]),
    "CR ends": ('n,v\r1,"a\r\rb"\r2,c\r', [("1", "a\r\rb"), ("2", "c")]),
    "mixed ends": (
        'n,v\r1,"a\nb"\r2,c\n3,d\r\n',
        [("1", "a\nb"), ("2", "c"), ("3", "d")],
    ),
    "unclosed quote": (
        'n,v\n1,a\n2,"b\n3,c\n4,d\n',
        [("1", "a"), ("2", "b\n3,c\n4,d\n")],
    ),
    "cut off": ('n,v\n1,"b\n3,c', [("1", "b\n3,c")]),
    "marked and unclosed": ('\ufeffn,v\n1,"b\n3,c\n', [("1", "b\n3,c\n")]),
    "marked, long last line": ('\ufeffn,v\n1,"b and more\n', [("1", "b and more\n")]),
    "marked and cut off": ('\ufeffn,v\n1,"b\n3,c', [("1", "b\n3,c")]),
    "quotes alone": ('n,v\n"\n","\n"\n"\n""\n",x', [("\n", "\n"), ('\n"\n', "x")]),
    "ragged": (
        '\ufeff"n",v\r\n1,""\r\n\r\n2\r\n3,"x\ny",surplus\r\n4,last',
        [("1", None), ("2", None), ("3", "x\ny"), ("4", "last")],
    ),
}


def make_session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


@pytest.fixture(scope="module")
def small_splits(spark):
    """Return a session with input splits small enough that many records cross a boundary."""
    return make_session_with_split_size(spark, 700)


def generate_records(count: int) -> list[tuple]:
    random_choice = random.Random(count).choice
    return [
        (str(i), random_choice(VALUES), random_choice(VALUES)) for i in range(count)
    ]


@pytest.mark.parametrize("split_bytes", [700, 2**27])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, split_bytes):
    session = make_session_with_split_size(spark, split_bytes)
    path = str(tmp_path / "an export")
    rows = [
        *generate_records(500),
        ("long", "line\n" * 1000, "x" * 5000),
        ("n", "a.b", "data"),
    ]
    source_df = session.createDataFrame(rows, "n string, `a.b` string, data string")
    write_csv(source_df.coalesce(2), path)

    assert scan_csv(session, path, view="export").dtypes == source_df.dtypes
    assert_same_rows(session.table("export"), rows)
    assert (
        scan_csv(session, path, position="at").orderBy("at").drop("at").collect()
        == rows
    )


@pytest.mark.parametrize("split_bytes", [4, 2**27])
@pytest.mark.parametrize("name", EDGE_CASE_FILES)
def test_edge_case_files_parse_identically_across_split_sizes(
    spark, tmp_path, name, split_bytes
):
    text, expected = EDGE_CASE_FILES[name]
    (tmp_path / "export.csv").write_bytes(text.encode())
    assert_same_rows(
        scan_csv(make_session_with_split_size(spark, split_bytes), str(tmp_path)),
        expected,
    )


@pytest.mark.parametrize("split_bytes", [5, 23, 2**27])
def test_truncated_files_match_python_csv_reader(spark, tmp_path, split_bytes):
    full_text = '1,"a\n\nb"\n2,7"\n3,"x""\r\n,y\n"\n4,"z,"\n'
    expected = []
    for end in range(1, len(full_text) + 1):
        for name, bom in (("plain", ""), ("marked", "\ufeff")):
            (tmp_path / f"{name}-{end}.csv").write_bytes(
                f"{bom}n,v\n{full_text[:end]}".encode()
            )
            rows = csv.reader(io.StringIO(full_text[:end], newline=""))
            expected += [(row_id, "".join(value) or None) for row_id, *value in rows]
    session = make_session_with_split_size(spark, split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    assert_same_rows(scan_csv(session, str(tmp_path)), expected)


def test_scan_avoids_shuffle_without_cross_split_records(small_splits, tmp_path):
    (tmp_path / "export.csv").write_text("n,n,\n" + '1,"a,b",c\n' * 500)
    df = scan_csv(small_splits, str(tmp_path))
    assert "Exchange" not in get_physical_plan(df)
    assert df.rdd.getNumPartitions() > 5
    assert_same_rows(df, [("1", "a,b", "c")] * 500)


def test_scan_merges_only_splits_spanned_by_a_record(small_splits, tmp_path):
    value = "line\n" * 40
    (tmp_path / "export.csv").write_text(
        "n\n" + "1\n" * 650 + f'"{value}"\n' + "1\n" * 1000
    )
    df = scan_csv(small_splits, str(tmp_path))
    assert "IN (700,1400)" in get_physical_plan(df)
    assert_same_rows(df, [("1",)] * 1650 + [(value,)])


def test_unclosed_quote_beyond_record_limit_reports_file_and_offset(
    small_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_splits, "LONGEST_RECORD", 2000)
    (tmp_path / "export.csv").write_text('n\n"' + "line\n" * 1000)
    with pytest.raises(ValueError, match="after byte 0 of .*export.csv is not closed"):
        scan_csv(small_splits, str(tmp_path))


def test_single_line_mode_reads_multiple_partitions(small_splits, tmp_path):
    rows = [(str(i), '{"a": "b,c"}') for i in range(300)]
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows([("n", "data"), *rows])

    df = scan_csv(small_splits, str(tmp_path), multi_line=False)
    assert df.rdd.getNumPartitions() > 5
    assert_same_rows(df, rows)


@pytest.mark.parametrize("multi_line", [True, False])
def test_mismatched_headers_fail_the_job(spark, tmp_path, multi_line):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        scan_csv(spark, str(tmp_path), multi_line=multi_line).collect()


def test_delivery_parsing_scans_once_without_shuffle(spark, awkward_dir):
    plan = get_physical_plan(
        parse_file_records(RawTables(spark, awkward_dir).deliveries)
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_delivery_records_match_between_folder_and_table(spark, awkward_dir, tmp_path):
    for delivery in RawTables(spark, awkward_dir).deliveries.collect():
        Path(tmp_path, f"{delivery.file_id}.csv").write_bytes(delivery.body.encode())

    folder_df = csv_scan_files(spark, awkward_dir, csv_folder=str(tmp_path))
    table_df = csv_scan_files(spark, awkward_dir)
    assert_same_rows(folder_df.drop("file_id"), table_df.drop("file_id"))


def test_large_delivery_is_repartitioned_and_preserves_record_numbers(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    count = 5000
    body = "n,data\n" + "".join(f"{i},{'x' * 200}\n" for i in range(1, count + 1))
    files_df = session.createDataFrame(
        [(1, body), (2, "n\n1")], "file_id int, body string"
    )

    repartitioned_df = parse_file_records(files_df, ["n"], spread=True)
    records = repartitioned_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(records) == count + 1
    assert all(int(record.n) == record.record_no for record in records)
    assert max(Counter(record.task for record in records).values()) < count / 4
