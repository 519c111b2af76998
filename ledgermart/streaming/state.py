"""Shared stateful streaming operators. Each micro-batch accesses state only for its own keys."""

import sys
from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgermart.storage.tables import DELETED_COLUMN

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INTEGER_FIELDS = ("start", "end", "next_start", "entries", "amounts")
_RUN_DTYPE = np.dtype([*((name, "<i8") for name in _INTEGER_FIELDS), ("amount", "<f8")])
_MAX_TIME = 2**63 - 1


def deduplicate_events(changes_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by `event_id`. The state store holds only the IDs."""
    return changes_df.dropDuplicates(["event_id"])


def track_value_changes(changes_df: DataFrame) -> DataFrame:
    """Emit retractions and additions for documents whose `value` changes in a micro-batch.

    A document's value comes from its latest change in log order; null means no value. When a
    micro-batch changes it, the old `value` is emitted with `sign` -1 and the new one with `sign` 1.
    The query must run in update output mode.

    Each task first reduces every Arrow batch to the latest change per document. These changes are
    kept in state with their micro-batch timestamp, which distinguishes the current batch from
    earlier ones. A document's state therefore grows with the number of batches it appears in,
    not with its row count.
    """
    projected_df = changes_df.selectExpr(
        "document_id",
        f"coalesce(unix_micros(row_time), {-_MAX_TIME}) AS time",
        "event_id",
        "value",
    )
    history_df = (
        projected_df.mapInArrow(_reduce_to_latest_changes, projected_df.schema)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("document_id")
        .agg(
            F.expr("collect_list(struct(time, event_id, batch_time, value)) AS changes")
        )
    )
    values_df = history_df.selectExpr(
        "array_max(filter(changes, it -> it.batch_time != current_timestamp())).value AS old",
        "array_max(changes).value AS new",
    )
    updated_df = values_df.where("NOT old <=> new")
    return updated_df.selectExpr("stack(2, -1, old, 1, new) AS (sign, value)").dropna()


def track_run_changes(
    activity_df: DataFrame, max_gap: int, key: Literal["start", "end"]
) -> DataFrame:
    """Sessionize a stream of `user_id`, integer `time` and `amount`, emitting the changed runs.

    A run has `start`, `end`, `next_start`, `entries` and `amount`. If a run's `key` no longer
    exists, it is emitted as a tombstone: its previous values with `deleted` set. Spark's session
    windows require a watermark to update their output. This operator does not, so arbitrarily
    late rows still extend or merge a user's runs.

    Each task first pre-aggregates its rows into one span per user and gap-sized time bucket. A
    user's state and input therefore grow with the time range covered, not with the row count.
    """
    bucket_expr = f"time - pmod(time, {max_gap + 1}) AS slot"
    bucketed_df = activity_df.selectExpr("user_id", "time", "amount", bucket_expr)
    totals_schema = "entries long, amounts long, amount double"
    spans_df = bucketed_df.mapInArrow(
        _reduce_to_spans, f"user_id string, start long, end long, {totals_schema}"
    )
    changed_runs_df = spans_df.groupBy("user_id").applyInPandasWithState(
        partial(_update_run_state, max_gap, key),
        f"user_id string, start long, end long, next_start long, {totals_schema}, {DELETED_COLUMN} boolean",
        "runs binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changed_runs_df.selectExpr(
        "user_id",
        "start",
        "end",
        f"nullif(next_start, {_MAX_TIME}) AS next_start",
        "entries",
        "if(amounts > 0, amount, NULL) AS amount",
        DELETED_COLUMN,
    )


def _reduce_to_latest_changes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("time", "descending"), ("event_id", "descending")]
        )
        encoded_ids = sorted_batch["document_id"].dictionary_encode(
            null_encoding="encode"
        )
        _, latest_indices = np.unique(encoded_ids.indices.to_numpy(), return_index=True)
        yield sorted_batch.take(latest_indices)


def _reduce_to_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aggregations = {
        "start": ("time", "min"),
        "end": ("time", "max"),
        "entries": ("time", "count"),
        "amounts": ("amount", "count"),
        "amount": ("amount", "sum"),
    }
    for batch in batches:
        grouped = pa.table(batch).group_by(["user_id", "slot"], use_threads=False)
        spans = grouped.aggregate(list(aggregations.values()))
        columns = {
            name: spans["_".join(agg)].fill_null(0)
            for name, agg in aggregations.items()
        }
        yield from pa.table({"user_id": spans["user_id"], **columns}).to_batches()


def _update_run_state(
    max_gap: int,
    key: str,
    user: tuple[str],
    spans: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    old_runs = new_runs = np.frombuffer(
        state.get[0] if state.exists else b"", _RUN_DTYPE
    )
    for pdf in spans:
        incoming_spans = np.zeros(len(pdf), _RUN_DTYPE)
        for name in pdf.columns[1:]:
            incoming_spans[name] = pdf[name]
        new_runs = _merge_spans(np.concatenate([new_runs, incoming_spans]), max_gap)
    state.update((new_runs.tobytes(),))

    existing_runs = set(old_runs.tolist())
    current_keys = set(new_runs[key].tolist())
    upserts = new_runs[[run not in existing_runs for run in new_runs.tolist()]]
    tombstones = old_runs[
        [run_key not in current_keys for run_key in old_runs[key].tolist()]
    ]
    changed_runs = np.concatenate([upserts, tombstones])
    columns = {name: changed_runs[name] for name in _RUN_DTYPE.names}
    is_deleted = np.arange(len(changed_runs)) >= len(upserts)
    yield pd.DataFrame({"user_id": user[0], **columns, DELETED_COLUMN: is_deleted})


def _merge_spans(spans: np.ndarray, max_gap: int) -> np.ndarray:
    spans = spans[np.argsort(spans["start"], stable=True)]
    running_max_end = np.maximum.accumulate(spans["end"])
    run_offsets = np.flatnonzero(
        np.append(True, spans["start"][1:] - running_max_end[:-1] > max_gap)
    )
    runs = spans[run_offsets]
    runs["end"] = np.maximum.reduceat(spans["end"], run_offsets)
    runs["next_start"] = np.append(runs["start"][1:], _MAX_TIME)
    for name in ("entries", "amounts", "amount"):
        runs[name] = np.add.reduceat(spans[name], run_offsets)
    return runs
