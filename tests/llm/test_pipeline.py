"""Test that each pipeline stage removes exactly the records seeded for it."""

import pytest

import corpus_pipeline
from ledgermart.storage.workspace import materialize
from tests.llm.corpora import Prose, documents, make_edge_case_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    gen = Prose(17)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_item = gen.text(30)
    # The insult is synthetic test data.
    insults = [" blockhead"] * 20 + [""] * 80
    texts = {
        i: f"{gen.text(40)}\n{gen.text(40)}{insult}" for i, insult in enumerate(insults)
    }
    texts[100] = texts[50]
    texts[101] = texts[51].split("\n")[0] + "\nits own line"
    texts[102] = texts[52].replace("\n", " ") + " ke"
    texts[103] = f"{gen.text(200)} {benchmark_item} {gen.text(200)}"
    docs_df = documents(spark, [*texts.items(), *make_edge_case_rows(gen)])
    tables = {
        "documents": docs_df.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "labels": spark.range(100).selectExpr("id AS doc_id", "int(id < 20) AS toxic"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_item), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_expected_documents(spark, folder):
    expected_dropped_ids = {
        "toxicity": list(range(20)),
        "line_dedup": [100, 9004],
        "near_dedup": [102],
        "decontamination": [103],
    }
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, folder))
        dropped = (
            docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id")).collect()
        )
        assert sorted(row.doc_id for row in dropped) == expected_dropped_ids[name]
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    assert docs_df.where("doc_id = 101").select("text", "n_chars").first() == (
        "its own line",
        12,
    )
    assert pack(spark, docs_df, folder).where("piece = 0").count() == docs_df.count()


def test_drops_benchmark_leak_partially_removed_by_line_dedup(spark, tmp_path):
    gen = Prose(18)
    lines = [gen.text(16) for _ in range(3)]
    benchmark_item = "\n".join(lines)
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_item)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, f"{gen.text(60)} {benchmark_item} {gen.text(60)}") for i in (1, 2)]
    docs_df = documents(spark, [*rows, (3, gen.text(60))])
    docs_df = materialize(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    )
    deduped_text = docs_df.where("doc_id = 2").first().text
    assert [line in deduped_text for line in lines] == [True, False, True]
    filtered_df = corpus_pipeline.drop_benchmark_leaks(spark, docs_df, str(tmp_path))
    assert [row.doc_id for row in filtered_df.collect()] == [3]


def test_empty_corpus_returns_no_sequences(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{folder}/{name}.parquet").limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
