"""Schemas of the app's three exported logs and the JSON fields in their documents."""

from dataclasses import dataclass, replace

from ledgermart.operators.fields import FieldSpec

# Ledger entry fields.
AMOUNT = FieldSpec("amount", ("amount",), "float")
CREATION_TIME = FieldSpec(
    "creation_timestamp", ("creation_timestamp", "_seconds"), "int"
)
BALANCE = FieldSpec(
    "customer_net_balance_after_transaction",
    ("customer_net_balance_after_transaction",),
    "float",
)
NOTE = FieldSpec("note", ("note",))
TRANSACTION_TIME = FieldSpec(
    "transaction_timestamp", ("transaction_timestamp", "_seconds"), "int"
)
TRANSACTION_TYPE = FieldSpec("transaction_type", ("transaction_type",))
ENTRY_TYPE = FieldSpec("type", ("type",))
USER_ID = FieldSpec("user_id", ("user_id",))
CUSTOMER_ID = FieldSpec("customer_id", ("customer_id",))
EXACT_AMOUNT = replace(AMOUNT, dtype="money")

# Profile snapshot fields. The key `businesss_type` is misspelled in the source data.
PROFILE_ID = FieldSpec("id", ("id",))
LAST_ACTIVITY = FieldSpec(
    "user_last_activity", ("user_last_activity", "_seconds"), "int"
)
SIGNUP_DATE = FieldSpec("user_signup_date", ("user_signup_date", "_seconds"), "int")
RATING = FieldSpec("rating", ("rating", "stars"), "float")
BUSINESS_NAME = FieldSpec("business_name", ("business_name",))
BUSINESS_TYPE = FieldSpec("business_type", ("businesss_type",))
PROFILE_USER_ID = replace(PROFILE_ID, name="user_id")


@dataclass(frozen=True)
class Source:
    """Schema and metadata for an exported log.

    `name` identifies its typed view and staging table, and `table` its raw table. `number_column`
    holds the row's sequence number; all other raw columns are strings.
    """

    name: str
    table: str
    number_column: str
    text_columns: tuple[str, ...]
    time_column: str
    user_column: str
    fields: tuple[FieldSpec, ...] = ()

    @property
    def schema(self) -> str:
        """The raw table schema as a DDL string."""
        string_columns = (f"{name} string" for name in self.text_columns)
        return ", ".join([f"{self.number_column} bigint", *string_columns])


TRANSACTIONS = Source(
    name="transactions",
    table="raw_transactions",
    number_column="event_id",
    text_columns=("timestamp", "parent_path", "document_id", "operation", "data"),
    time_column="timestamp",
    user_column="user_id",
    fields=(
        AMOUNT,
        CREATION_TIME,
        BALANCE,
        NOTE,
        TRANSACTION_TIME,
        TRANSACTION_TYPE,
        ENTRY_TYPE,
        USER_ID,
    ),
)
USERS = Source(
    name="users",
    table="raw_users",
    number_column="event_id",
    text_columns=("timestamp", "document_id", "operation", "data"),
    time_column="timestamp",
    user_column="id",
    fields=(PROFILE_ID, LAST_ACTIVITY, SIGNUP_DATE, RATING),
)
ANALYTICS = Source(
    name="analytics",
    table="raw_analytics",
    number_column="row_id",
    text_columns=(
        "event_timestamp",
        "event_name",
        "user_id",
        "device_id",
        "device_language",
        "city_geoip",
        "app_version",
        "device_model",
    ),
    time_column="event_timestamp",
    user_column="user_id",
)
SOURCES = (USERS, ANALYTICS, TRANSACTIONS)

DELIVERIES_SCHEMA = "file_id bigint, file_name string, landed_at timestamp, body string"
FIELD_SPECS_SCHEMA = (
    "field_name string, source_table string, key_path array<string>, dtype string"
)
