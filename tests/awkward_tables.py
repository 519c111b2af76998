"""Generate small raw tables with a high proportion of edge cases.

All IDs, notes, phone numbers and malformed documents are synthetic. The data is skewed so that one
user has a third of the rows, and timestamps are clustered to make ties and boundary values common.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgermart.sources.schemas import ANALYTICS, TRANSACTIONS, USERS, Source

USER_IDS = ["", " u1", "U1", "7", "ü", "😀", "～", "a/b", *(f"u{n}" for n in range(16))]
BASE_TIMESTAMPS = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        (2020, 6, 28),
        (2020, 7, 1),
        (2021, 3, 1),
        (2021, 3, 31),
        (2021, 11, 20),
        (2022, 1, 1),
        (2022, 1, 18),
        (2022, 2, 17),
        (2022, 3, 19),
        (2022, 4, 1),
        (2022, 4, 18),
    ]
]
OFFSETS = [
    -86_400,
    -1,
    0,
    0,
    0,
    1,
    60,
    61,
    121,
    299,
    300,
    599,
    1_800,
    1_801,
    86_400,
    14 * 86_400,
]
# Document values are raw JSON strings, so numeric literals keep their exact formatting.
EDGE_CASE_AMOUNTS = (
    'null 0 -5 12.345 0.005 "7.5" 125e-1 "1,200" "" true [1] {"value":3} 1e39 "NaN" 5000000.25'
).split()
EDGE_CASE_SECONDS = [
    "null",
    "0",
    "-86401",
    "1650000000000",
    '"soon"',
    "2000000000",
    '"1640995200.9"',
]
EDGE_CASE_POINTS = ['{"lat":null}', '{"lat":"x"}', "{}", "[1,2]"]
EDGE_CASE_RATINGS = [
    '{"stars":null}',
    '{"stars":" 4.5 "}',
    '{"stars":9}',
    "3",
    '{"rating":{"stars":1},"stars":2}',
]
SHARED_PHONES = ['"+999 01"', '"(999)01"', "99902"]
VERSIONS = ["1.9.1", "1.10.0", "01.9.1", "2.3.0-beta", " 1.0.0", "1.2.3456789012", None]
UNREADABLE_DOCUMENTS = [
    None,
    "",
    " \n",
    "[]",
    "null",
    "3",
    '"text"',
    "{'a': 1}",
    '{"a": 1',
    '{"a": 1} x',
]
NOTES = [
    "",
    "rice oil",
    "loan paid",
    'a "b", c',
    "two\nlines",
    "back\\slash",
    "🧺 ژو",
    "x" * 70,
]

SCHEMAS = {
    **{
        source.table: pa.schema(
            [
                (source.number_column, pa.int64()),
                *((n, pa.string()) for n in source.text_columns),
            ]
        )
        for source in (TRANSACTIONS, USERS, ANALYTICS)
    },
    "export_files": pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            "landed_at": pa.timestamp("us", "UTC"),
            "body": pa.string(),
        }
    ),
    "field_specs": pa.schema(
        {
            "field_name": pa.string(),
            "source_table": pa.string(),
            "key_path": pa.list_(pa.string()),
            "dtype": pa.string(),
        }
    ),
}
FIELD_SPECS = [
    ("amount", "raw_transactions", ["amount"], "float"),
    ("it's `odd`", "raw_transactions", ["note"], "string"),
    ("typed", "raw_transactions", ["creation_timestamp", "_seconds"], "int"),
    ("no_path", "raw_transactions", [], "string"),
    ("no_such_type", "raw_transactions", ["note"], "date"),
    ("stars", "raw_users", ["rating", "stars"], "float"),
    ("whole_stars", "raw_users", ["rating", "stars"], "int"),
    ("whole_rating", "raw_users", ["rating"], "string"),
    ("other_case", "raw_users", ["ID"], "string"),
    ("id", "raw_users", ["id"], "string"),
    ("dotted", "raw_users", ["settings", "a.b/c~"], "string"),
    ("elsewhere", "raw_analytics", ["user_id"], "string"),
]


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write the rows of one raw table to a Parquet file."""
    records = [dict(zip(SCHEMAS[table].names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, SCHEMAS[table]), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all raw tables, leaving unspecified ones empty, and return the directory path."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


class EdgeCaseTableGenerator:
    """Generate random rows for all five raw tables from a single seed."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def write(self, folder: Path) -> str:
        """Write the tables and return the directory path."""
        return write_tables(
            folder,
            raw_transactions=self._with_repeats(
                [self._ledger_row(n) for n in range(1500)]
            ),
            raw_users=self._with_repeats([self._profile_row(n) for n in range(400)]),
            raw_analytics=[
                self._app_event(n) for n in self._random.sample(range(9000), 1500)
            ],
            export_files=self._deliveries(TRANSACTIONS),
            field_specs=FIELD_SPECS,
        )

    def _mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return (
            self._pick(edge_cases)
            if self._random.random() < edge_case_rate
            else default
        )

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.choices(rows, k=len(rows) // 10) + [rows[0]] * 60
        return self._random.sample(rows, len(rows))

    def _user(self, id_slice: slice = slice(None)) -> str | None:
        return self._mostly(self._pick([None, *USER_IDS[id_slice]]), ["hot"], 1 / 3)

    def _moment(self) -> datetime:
        return self._pick(BASE_TIMESTAMPS) + timedelta(seconds=self._pick(OFFSETS))

    def _time_text(self) -> str | None:
        timestamp = self._moment()
        edge_cases = [
            f"{timestamp:%Y-%m-%d}",
            f"{timestamp:%Y-%m-%dT%H:%M:%S}.000001Z",
            f"{timestamp + timedelta(minutes=330):%Y-%m-%dT%H:%M:%S}.5+05:30",
            f"{timestamp - timedelta(hours=8):%Y-%m-%d %H:%M:%S}-08:00",
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
            "1969-12-31 23:59:59.5 UTC",
            *(None, "", "2021-02-30", "2021-03", "0000-00-00 00:00:00", " 2021-03-01"),
        ]
        return self._mostly(f"{timestamp:%Y-%m-%d %H:%M:%S} UTC", edge_cases, 0.3)

    def _seconds(self) -> str:
        seconds = self._mostly(
            str(int(self._moment().timestamp())), EDGE_CASE_SECONDS, 0.1
        )
        return self._mostly(
            f'{{"_seconds":{seconds}}}', ["5", "{}", r'"{\"_seconds\":1}"'], 0.05
        )

    def _document(self, fields: dict[str, str]) -> str | None:
        sampled = [field for field in fields.items() if self._random.random() > 0.04]
        self._random.shuffle(sampled)
        sampled = self._mostly(
            sampled, [[(sampled[-1][0], '{"stars":9,"_seconds":9}'), *sampled]], 0.05
        )
        padding = self._pick(["", "", " ", "\n  "])
        text = (
            "{"
            + ",".join(
                f"{padding}{json.dumps(key)}:{padding}{value}" for key, value in sampled
            )
            + "}"
        )
        return self._mostly(text, UNREADABLE_DOCUMENTS, 0.08)

    def _text(self, *choices) -> str:
        return json.dumps(self._pick(choices), ensure_ascii=self._random.random() < 0.5)

    def _operation(self) -> str | None:
        return self._mostly(
            "CREATE", ["UPDATE", "UPDATE", "DELETE", "delete", "", None], 0.3
        )

    def _ledger_row(self, event_id: int) -> tuple:
        amount = str(self._pick([10, 10, 20, 25, 40, 55.5]))
        document = {
            "amount": self._mostly(amount, EDGE_CASE_AMOUNTS),
            "customer_net_balance_after_transaction": self._mostly(
                amount, EDGE_CASE_AMOUNTS
            ),
            "creation_timestamp": self._seconds(),
            "transaction_timestamp": self._seconds(),
            "note": self._text(None, 12, *NOTES),
            "transaction_type": self._text(
                *["credit"] * 5, *["debit"] * 3, "Credit", "", None
            ),
            "type": self._text("goods", "loan", None),
            "user_id": self._mostly(
                self._text(self._user(slice(None, -3))), ["7"], 0.01
            ),
            "customer_id": self._text(None, "", "c1", "c1", "hot", "u1", "u2", "u3"),
        }
        document_id = self._mostly(
            f"d{self._random.randrange(1800)}", [None, "", "d0"], 0.1
        )
        path = self._mostly(
            f"users/{self._user()}/entries", [None, "", "users//entries"]
        )
        data = self._document(document)
        return event_id, self._time_text(), path, document_id, self._operation(), data

    def _profile_row(self, event_id: int) -> tuple:
        user_id = self._user(slice(None, None, self._pick([2, 3])))
        phone = self._mostly(self._text("", "000", "n/a"), SHARED_PHONES, 0.02)
        coordinates = self._mostly('{"lat":1.5,"lng":2}', EDGE_CASE_POINTS, 0.4)
        phone_fields = f'"mobile_no":{phone},"alternate_mobile_no":null'
        business_card = f'{{"name":"in",{phone_fields},"coordinates":{coordinates}}}'
        document = {
            "id": self._text(user_id, user_id, user_id, user_id, self._user()),
            "user_last_activity": self._seconds(),
            "user_signup_date": self._seconds(),
            "rating": self._mostly('{"stars":4}', EDGE_CASE_RATINGS, 0.3),
            "business_name": self._text("Shop", "Shop", "Shop", "shop", None),
            "businesss_type": self._text(
                "grocery", "grocery", "grocery", "tailor", "", None
            ),
            "business_card": self._mostly(
                business_card, ["null", "{}", "[]", '"none"']
            ),
            "business_card_name": '"out"',
            "coordinates": self._mostly("{}", ['{"lat":0}']),
            "fcm_token": self._mostly(f'"t{event_id}"', ['""', '"99901"'], 0.01),
            "settings": self._pick(
                [
                    '{"a.b/c~":true}',
                    '{"reminders":{"sms":{"quiet":{"from":{"hour":22.5}}}}}',
                    "{}",
                ]
            ),
        }
        operation = self._mostly(self._operation(), ["DELETE"])
        return event_id, self._time_text(), user_id, operation, self._document(document)

    def _app_event(self, row_id: int) -> tuple:
        user_id = self._user(slice(None, None, self._pick([2, 5])))
        event_names = ["sign_up", *["add_customer", "add_entry", "send_reminder"] * 4]
        return (
            row_id,
            self._time_text(),
            self._pick([*event_names, "ADD_ENTRY", "", None]),
            user_id,
            self._mostly(self._pick([f"phone-{user_id}", "", None]), ["shared"], 0.002),
            self._pick(["en-us", "EN_gb", " ur ", "-x", "İt", "", None]),
            self._pick(["Port, East", "(not set)", "(Not Set)", " Lün ", "", None]),
            self._pick(VERSIONS),
            self._pick(["A3", 'Tab 7"', "two\nlines", "", None]),
        )

    def _deliveries(self, source: Source) -> list[tuple]:
        columns = [source.number_column, *source.text_columns]
        records = [dict(zip(columns, self._ledger_row(10_000 + n))) for n in range(60)]
        bodies = ["", "\ufeff\n", ",".join(columns)]
        for _ in range(40):
            header = self._random.sample([*columns, "shard"], self._pick([6, 7, 7]))
            buffer = io.StringIO()
            writer = csv.writer(
                buffer,
                lineterminator=self._pick(["\n", "\r\n", "\n\n"]),
                quoting=self._pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            )
            writer.writerow(header)
            for row in self._random.sample(records, self._pick([1, 2, 8])):
                fields = [row.get(name) for name in header]
                writer.writerow(
                    self._mostly(fields, [fields[:-2], [*fields, "extra"]], 0.1)
                )
            body = self._mostly("", ["\ufeff"]) + buffer.getvalue()
            bodies += [self._mostly(body, [body[:-40]])] * self._pick([1, 1, 2])
        files = zip(self._random.sample(range(500), len(bodies)), bodies)
        return [
            (file_id, "entries.csv", self._pick(BASE_TIMESTAMPS[-3:]), body)
            for file_id, body in files
        ]
