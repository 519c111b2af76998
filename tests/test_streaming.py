"""Test streaming tables with late-arriving data, duplicates and restarts.

Each batch is processed by a new query that resumes from the checkpoint, then replayed to
simulate an application crash after the batch is written but before it is committed.
"""

import random
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ledgermart import cli
from ledgermart.defaults import RUN_TIME
from ledgermart.plans.jobs import customer_table_direct
from ledgermart.storage.tables import BatchLog
from ledgermart.streaming.alerts import DormancyAlerts, EntryBursts, UnsyncedEntries
from ledgermart.streaming.balances import AccountBalances
from ledgermart.streaming.customers import CustomerTable, OpenAccounts
from ledgermart.streaming.daily_totals import DailyTotals
from ledgermart.streaming.ingest import IngestedTransactions
from tests.awkward_tables import write_table, write_tables
from tests.comparison import assert_same_rows
from tests.rows import (
    make_app_event,
    make_ledger_entry,
    make_timestamp,
    make_profile_snapshot,
)


@pytest.fixture
def feeder(spark, tmp_path):
    """Given a table class, build a function that ingests rows and returns the updated table."""
    file_ids = count()

    def make_ingest_fn(table_cls, **settings):
        class CrashAfterWriteTable(table_cls):
            def store(self, df, batch):
                super().store(df, batch)
                raise ConnectionError("the application died")

        def ingest(**rows_by_source):
            for source in table_cls.inputs:
                (tmp_path / source).mkdir(exist_ok=True)
            for source, rows in rows_by_source.items():
                write_table(
                    tmp_path / source / f"{next(file_ids)}.parquet",
                    f"raw_{source}",
                    rows,
                )
            with pytest.raises(StreamingQueryException, match="the application died"):
                run_stream(CrashAfterWriteTable)
            return run_stream(table_cls)

        def run_stream(stream_cls):
            table = stream_cls(spark, str(tmp_path / "table"), **settings)
            return table.catch_up(
                *(
                    table.arriving(name, str(tmp_path / name))
                    for name in table_cls.inputs
                )
            )

        return ingest

    return make_ingest_fn


def make_entry_created_at(
    event_id: int, epoch_seconds: int, user: str = "u", **kwargs
) -> tuple:
    return make_ledger_entry(
        event_id, user, creation_timestamp={"_seconds": epoch_seconds}, **kwargs
    )


def epoch_seconds_to_datetime(seconds: int) -> datetime:
    return datetime(1970, 1, 1, seconds // 3600, seconds // 60 % 60, seconds % 60)


def test_daily_totals_deduplicate_events_and_update_past_days(feeder):
    ingest = feeder(DailyTotals)
    first_entry = make_ledger_entry(1, "u", amount=5, at="2021-03-01")
    ingest(
        transactions=[
            first_entry,
            first_entry,
            make_ledger_entry(2, None, None, None, at="2022-04-01"),
        ]
    )
    ignored_rows = [
        first_entry,
        make_ledger_entry(4, "u", at=None),
        make_ledger_entry(5, "u", operation="UPDATE"),
    ]
    totals_df = ingest(
        transactions=[
            make_ledger_entry(3, "u", amount=2, at="2021-03-01"),
            *ignored_rows,
        ]
    )

    expected = [
        (date(2021, 3, 1), "credit", 2, 7.0, 5.0),
        (date(2022, 4, 1), None, 1, None, None),
    ]
    assert_same_rows(totals_df, expected)


def test_stale_profile_changes_do_not_overwrite_or_reopen_accounts(feeder):
    ingest = feeder(OpenAccounts)
    ingest(
        users=[
            make_profile_snapshot(1, "kept", "2021-05-01", business_name="new"),
            make_profile_snapshot(2, "closed", "2021-05-01", "DELETE"),
            make_profile_snapshot(3, "back", "2021-05-01", "DELETE"),
            make_profile_snapshot(4, "leaves", "2021-05-01", business_name="x"),
        ]
    )
    accounts_df = ingest(
        users=[
            make_profile_snapshot(5, "kept", None, business_name="old"),
            make_profile_snapshot(6, "closed", "2021-04-01", business_name="old"),
            make_profile_snapshot(7, "back", "2021-05-01"),
            make_profile_snapshot(8, "leaves", "2021-06-01", "DELETE"),
        ]
    )
    names_df = accounts_df.select("document_id", "event_id", "business_name")
    assert_same_rows(names_df, [("kept", 1, "new"), ("back", 7, None)])


def test_streaming_customer_table_matches_batch_output(spark, feeder, tmp_path):
    initial_rows = {
        "transactions": [
            make_ledger_entry(1, "u", "debit", 4),
            make_ledger_entry(2, None),
            make_ledger_entry(3, "quiet", at=None),
        ],
        "users": [
            make_profile_snapshot(
                9,
                "u",
                rating={"stars": 5},
                user_signup_date=make_timestamp("2021-01-01"),
            )
        ],
        "analytics": [make_app_event(9, "u", city="Later")],
    }
    late_rows = {
        "transactions": [
            make_ledger_entry(4, "u", at="2020-03-09"),
            *[make_ledger_entry(5, "u", at="2020-04-01")] * 2,
        ],
        "users": [
            make_profile_snapshot(1, "u", rating={"stars": 2}),
            make_profile_snapshot(2, None),
        ],
        "analytics": [make_app_event(1, "u", city=""), make_app_event(2, "no credit")],
    }
    ingest = feeder(CustomerTable, run_time=RUN_TIME)
    assert_same_rows(ingest(**initial_rows).select("user_id"), [(None,), ("quiet",)])

    full_data_dir = write_tables(
        tmp_path,
        **{
            f"raw_{name}": initial_rows[name] + late_rows[name] for name in initial_rows
        },
    )
    assert_same_rows(ingest(**late_rows), customer_table_direct(spark, full_data_dir))


def test_late_entry_merges_and_replaces_existing_bursts(feeder):
    ingest = feeder(EntryBursts, min_entries=2)
    bursts_df = ingest(
        transactions=[
            make_entry_created_at(ts, ts) for ts in (100, 399, 900, 901, 1201)
        ]
    )
    separate_bursts = [
        ("u", epoch_seconds_to_datetime(100), epoch_seconds_to_datetime(399), 2, 2.0),
        ("u", epoch_seconds_to_datetime(900), epoch_seconds_to_datetime(901), 2, 2.0),
    ]
    assert_same_rows(bursts_df, separate_bursts)

    bursts_df = ingest(
        transactions=[make_entry_created_at(ts, ts) for ts in (50, 100, 650)]
    )
    assert_same_rows(
        bursts_df,
        [("u", epoch_seconds_to_datetime(50), epoch_seconds_to_datetime(901), 6, 6.0)],
    )


def test_late_event_updates_or_retracts_dormancy_alert(feeder):
    def make_datetime(month: int, day_of_month: int) -> datetime:
        return datetime(2022, month, day_of_month)

    def make_events(*timestamps: datetime) -> list[tuple]:
        return [make_app_event(ts.toordinal(), "u", at=str(ts)) for ts in timestamps]

    ingest = feeder(DormancyAlerts, clock=RUN_TIME)
    alerts_df = ingest(
        analytics=make_events(
            make_datetime(1, 1), make_datetime(3, 1), make_datetime(6, 1)
        )
    )
    assert_same_rows(
        alerts_df,
        [
            ("u", make_datetime(1, 1), make_datetime(1, 31), make_datetime(3, 1)),
            ("u", make_datetime(3, 1), make_datetime(3, 31), None),
        ],
    )

    alerts_df = ingest(
        analytics=make_events(make_datetime(1, 10), make_datetime(3, 19))
    )
    assert_same_rows(
        alerts_df,
        [("u", make_datetime(1, 10), make_datetime(2, 9), make_datetime(3, 1))],
    )


def test_entry_confirms_events_regardless_of_arrival_order(feeder):
    def make_add_entry_event(epoch_seconds: int) -> tuple:
        return make_app_event(
            epoch_seconds,
            "u",
            "add_entry",
            at=f"{epoch_seconds_to_datetime(epoch_seconds)}.9",
        )

    ingest = feeder(UnsyncedEntries)
    unconfirmed_df = ingest(
        analytics=[
            make_add_entry_event(939),
            make_add_entry_event(940),
            make_add_entry_event(3000),
            make_add_entry_event(3060),
            make_app_event(1, "u"),
        ],
        transactions=[
            make_entry_created_at(1, 1000),
            make_entry_created_at(2, 3000, user="other"),
        ],
    )
    assert_same_rows(unconfirmed_df.select("row_id"), [(939,), (3000,), (3060,)])

    unconfirmed_df = ingest(
        analytics=[make_add_entry_event(1060), make_add_entry_event(1061)],
        transactions=[
            make_entry_created_at(3, 3000, operation="UPDATE"),
            make_entry_created_at(4, 3060),
        ],
    )
    assert_same_rows(unconfirmed_df.select("row_id"), [(939,), (1061,)])


@pytest.mark.parametrize(
    "kind", [EntryBursts, DormancyAlerts, UnsyncedEntries, IngestedTransactions]
)
def test_small_batch_updates_few_state_rows_without_table_scan(
    spark, tmp_path, monkeypatch, kind
):
    table = kind(spark, str(tmp_path / "table"))

    def ingest_batch(event_ids: range) -> list:
        """Ingest one row per event ID from each source and return the state operator metrics."""
        rows_by_source = {
            "transactions": [
                make_entry_created_at(i, i * 1000, f"u{i % 200}") for i in event_ids
            ],
            "analytics": [
                make_app_event(i, f"u{i % 200}", "add_entry") for i in event_ids
            ],
        }
        for source in kind.inputs:
            (tmp_path / source).mkdir(exist_ok=True)
            path = tmp_path / source / str(event_ids.start)
            if source in rows_by_source:
                write_table(path, f"raw_{source}", rows_by_source[source])
            else:
                path.write_text(
                    "event_id,data\n" + "".join(f"{i},{{}}\n" for i in event_ids)
                )
        query = table.start(
            *(table.arriving(name, str(tmp_path / name)) for name in kind.inputs)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators

    ingest_batch(range(2000))
    monkeypatch.setattr(
        BatchLog, "_combine", lambda *_: pytest.fail("a stored table was scanned")
    )
    for state in ingest_batch(range(2000, 2001)):
        assert state.numRowsUpdated <= 4 < 200 <= state.numRowsTotal


def test_updates_and_deletes_retract_prior_amounts_from_balances(feeder):
    def make_change_event(
        event_id: int, document_id: str, customer_id: str, **kwargs
    ) -> tuple:
        return make_ledger_entry(
            event_id, "u", of=document_id, customer_id=customer_id, **kwargs
        )

    ingest = feeder(AccountBalances)
    delete_event = make_change_event(9, "gone", "b", operation="DELETE")
    initial_rows = [
        make_change_event(1, "moved", "a", amount=5),
        make_change_event(2, "kept", "b", amount=7),
        delete_event,
    ]
    ingest(transactions=initial_rows)
    late_rows = [
        make_change_event(3, "gone", "b"),
        make_change_event(8, "kept", "b", amount=99, at=None),
    ]
    balances_df = ingest(
        transactions=[
            make_change_event(4, "moved", "b", kind="debit", amount=2),
            *late_rows,
        ]
    )
    assert_same_rows(balances_df, [("u", "b", 2, 7, 2, 5)])


def test_balances_match_full_recompute_after_each_out_of_order_batch(feeder):
    rng = random.Random(5)
    changes = [
        {
            "event_id": event_id,
            "of": f"d{rng.randrange(40)}",
            "at": rng.choice([None, "2021-03-01", "2021-03-02", "2021-03-03"]),
            "operation": rng.choice(["CREATE", "UPDATE", "UPDATE", "DELETE"]),
            "user": rng.choice(["u", "u", "U", "v", None]),
            "customer_id": rng.choice([*"abcdef", "", None]),
            "kind": rng.choice(["credit", "credit", "debit", "debit", "Credit", None]),
            "amount": rng.choice([*range(-2, 9), None]),
        }
        for event_id in range(240)
    ]
    shuffled_changes = rng.sample(changes + changes[::3], 320)

    def recompute_balances(events: list[dict]) -> list[tuple]:
        ordered_events = sorted(events, key=lambda e: (e["at"] or "", e["event_id"]))
        deltas_by_account = {}
        for event in {e["of"]: e for e in ordered_events}.values():
            account_key, amount = (event["user"], event["customer_id"]), event["amount"]
            if event["operation"] != "DELETE" and None not in (*account_key, amount):
                delta_by_type = {
                    "credit": (1, amount, 0, amount),
                    "debit": (1, 0, amount, -amount),
                }
                if event["kind"] in delta_by_type:
                    deltas_by_account.setdefault(account_key, []).append(
                        delta_by_type[event["kind"]]
                    )
        return [
            (*account_key, *map(sum, zip(*deltas)))
            for account_key, deltas in deltas_by_account.items()
        ]

    ingest = feeder(AccountBalances)
    for end in (80, 160, 240, 320):
        balances_df = ingest(
            transactions=[
                make_ledger_entry(**change)
                for change in shuffled_changes[end - 80 : end]
            ]
        )
        assert_same_rows(balances_df, recompute_balances(shuffled_changes[:end]))


def test_balances_keep_state_small_and_use_native_state_operators(spark, tmp_path):
    table = AccountBalances(spark, str(tmp_path / "table"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    original_conf = spark.conf.getAll

    def ingest_batch(event_ids: range, **kwargs) -> list:
        rows = [
            make_ledger_entry(i, "u", amount=i, customer_id=f"c{i % 200}", **kwargs)
            for i in event_ids
        ]
        write_table(landing_dir / str(event_ids.start), "raw_transactions", rows)
        query = table.start(table.arriving("transactions", str(landing_dir)))
        query.awaitTermination()
        return query.lastProgress.stateOperators

    ingest_batch(range(400))
    account_state, document_state = ingest_batch(range(400, 20_000), of="d7")
    assert account_state.operatorName == document_state.operatorName == "stateStoreSave"
    assert (account_state.numRowsUpdated, account_state.numRowsTotal) == (2, 200)
    assert (document_state.numRowsUpdated, document_state.numRowsTotal) == (1, 400)
    assert 0 < document_state.customMetrics["rocksdbTotalBytesWritten"] < 2000
    updated_df = (
        table.read().where("entries != 2").select("customer_id", "entries", "balance")
    )
    assert_same_rows(updated_df, [("c7", 1, 207), ("c199", 3, 199 + 399 + 19_999)])
    assert spark.conf.getAll == original_conf


def test_days_since_last_activity_advances_for_inactive_users(spark, feeder, tmp_path):
    profile = make_profile_snapshot(
        1, "u", user_last_activity=make_timestamp("2022-04-08")
    )
    feeder(CustomerTable, run_time=RUN_TIME)(
        transactions=[make_ledger_entry(1, "u")], users=[profile]
    )
    later_run_df = CustomerTable(
        spark, str(tmp_path / "table"), run_time=datetime(2022, 4, 21)
    ).read()
    recency_df = later_run_df.select(
        "days_since_last_activity", "days_since_signup", "created_at"
    )
    assert_same_rows(recency_df, [(13, None, datetime(2022, 4, 21))])


def test_stream_command_ingests_new_files_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_dir = str(tmp_path / "table")
    landing_dir.mkdir()
    args = cli.parse_arguments(
        ["stream", "file_ingest", table_dir, f"--deliveries={landing_dir}"]
    )
    # The truncated JSON document is synthetic test data.
    csv_contents = [
        'event_id,data\n1,"{""amount"": 5}"\n1,"{""amount"": 5}"\n2,"{""amou"\n',
        'data,event_id\r\n"{""amount"":""5""}",1\r\n"{""amount"": 5, ""note"": """"}",1\r\n',
    ]
    for file_id, content in enumerate(csv_contents):
        (landing_dir / f"{file_id}.csv").write_bytes(content.encode())
        args.run(spark, args)

    table = IngestedTransactions(spark, table_dir)
    stored_df = table.read().select("event_id", "amount", "note")
    assert_same_rows(stored_df, [("1", 5.0, None), ("1", 5.0, "")])
    quarantined_df = table.quarantine.read().select("record_no", "data", "reason")
    assert_same_rows(quarantined_df, [(3, '{"amou', "malformed")])
