"""Test corpus jobs that can be expressed in SQL against their DuckDB reference queries."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgermart.llm import jobs
from ledgermart.sources.duckdb_sql import build_statement
from tests.comparison import assert_same_rows, collect_sorted_rows, submit_selected_jobs
from tests.llm.corpora import Prose

JOBS = {
    job.__name__: job
    for job in (
        jobs.exact_copies,
        jobs.near_copies,
        jobs.documents_without_repeated_lines,
        jobs.benchmark_leaks,
        jobs.language_model_scores,
    )
}


@pytest.fixture(scope="module")
def edited_dir(tmp_path_factory):
    """Write synthetic duplicates above and below every threshold, plus empty and short texts."""
    gen = Prose(19)
    data_dir = tmp_path_factory.mktemp("edited")
    benchmark_items = [gen.text(40) for _ in range(10)]
    originals = [
        f"{gen.text(30)}\n\n{item}\r\n{gen.text(12)}" for item in benchmark_items
    ]
    texts = [gen.edited(gen.choice(originals), i % 7) for i in range(120)]
    texts += [
        None,
        "",
        " \n\x0b",
        "One two",
        "one TWO",
        "É!",
        "é!",
        originals[0].upper(),
    ]
    for name, id_col, values in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", benchmark_items),
    ):
        table = pa.table({id_col: range(len(values)), "text": values})
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outcomes(spark, request):
    yield from submit_selected_jobs(spark, request, JOBS)


@pytest.mark.parametrize("tables", ["edited_dir", "small_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        expected = conn.sql(build_statement(jobs.__package__, name)).to_arrow_table()

    actual, _ = outcomes[name, tables].result()
    assert actual.column_names == expected.column_names
    assert len(actual) > 0
    assert_same_rows(actual, collect_sorted_rows(expected))
