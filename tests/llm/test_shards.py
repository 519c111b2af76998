"""Test that shards are size-bounded and stable, and that message routing does not shuffle text."""

import pickle
import subprocess
import sys

import pyarrow as pa

from ledgermart.llm.documents import PassthroughColumns
from ledgermart.llm.shards import ShardedCorpus
from ledgermart.llm.similarity import Jaccard
from ledgermart.llm.workers import _CloudpickleWrapper
from tests.llm.corpora import documents


def test_shards_are_stable_and_only_messages_are_shuffled(spark):
    corpus = ShardedCorpus(documents(spark, [(i, "x" * 936) for i in range(90)]), 4000)

    def list_ids(shard):
        return pa.table(
            {"shard": [shard.number], "ids": [shard.rows["doc_id"].to_pylist()]}
        )

    def compare_ids(shard, messages):
        return pa.table(
            {"same": [messages["ids"].to_pylist() == [shard.seniority().tolist()]]}
        )

    ids_df = corpus.map(list_ids, "shard long, ids array<long>")
    ids_per_shard = [row.ids for row in ids_df.collect()]
    assert sorted(doc_id for ids in ids_per_shard for doc_id in ids) == list(range(90))
    assert max(map(len, ids_per_shard)) == 4
    assert corpus.text_bytes == 90 * 936

    comparison_df = corpus.map_with(ids_df, compare_ids, "same boolean")
    assert (
        comparison_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert [row.same for row in comparison_df.collect()] == [True] * len(ids_per_shard)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("corpus_shards")
    ]


def test_passthrough_preserves_duplicate_id_and_text_column_names(spark):
    docs_df = spark.sql("SELECT 'a' AS TEXT, 1 AS doc_id, 'b' AS text, 2 AS doc_id")
    passthrough = PassthroughColumns(docs_df)
    assert passthrough.rows.select("doc_id", "text").first() == (1, "b")
    restored_df = passthrough.restore(passthrough.rows)
    assert (restored_df.columns, restored_df.first()) == (
        docs_df.columns,
        docs_df.first(),
    )


def test_wrapped_objects_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; assert pickle.load(sys.stdin.buffer).reached(4, 4, 5)"
    payload = pickle.dumps(_CloudpickleWrapper(Jaccard(0.8)))
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=payload, cwd=tmp_path, check=True
    )
