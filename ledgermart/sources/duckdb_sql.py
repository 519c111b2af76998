"""DuckDB reference queries that independently compute each job's expected output.

Each package stores its queries in its `sql` folder. They can use the typed CTEs defined here over
the raw tables: entries, snapshots, app_events, their live versions and file records. The queries
are used only by tests to validate job output.
"""

import re
from importlib.resources import files

_QUERY_REFERENCE_PATTERN = re.compile(r"\$\{(?:([\w.]+):)?(\w+)\}")
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?( UTC|Z|[+-]\d\d:\d\d)?)?"


def _row_time_sql(text: str) -> str:
    local_time = rf"regexp_extract({text}, '^.{{10}}([ T][\d:.]+)?')"
    offset = rf"regexp_replace(regexp_extract({text}, '[+-]\d\d:\d\d$'), '^\+', '')"
    return f"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} NOT LIKE '0000%'
        THEN try_cast({local_time} AS TIMESTAMP)
             - coalesce(try_cast({offset} || ':00' AS INTERVAL), INTERVAL 0 SECOND) END"""


def _json_value_sql(path: str) -> str:
    """Build SQL to extract the JSON at a key path in `document`, using the last duplicate key."""
    return f"""list_reduce({path}, lambda node, key: CASE WHEN json_type(node) = 'OBJECT' THEN
        list_reverse(json_extract(node, '$.*'))[list_position(list_reverse(json_keys(node)), key)]
        END::VARCHAR, document)"""


def _text(*keys: str) -> str:
    return f"json_extract_string({_json_value_sql(str(list(keys)))}, '$')"


def _cast_decimal_sql(text: str, dtype: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}')
        AND isfinite(try_cast({text} AS FLOAT)) THEN try_cast({text} AS {dtype}) END"""


def _cast_int_sql(text: str) -> str:
    return (
        rf"try_cast(regexp_extract({text}, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER)"
    )


def _change_log_sql(table: str) -> str:
    """Build SQL that nullifies a change log's empty strings and adds `row_time` and `document`.

    `document` is null unless `data` is a valid JSON object.
    """
    return f"""SELECT * REPLACE (nullif("timestamp", '') AS "timestamp", nullif(data, '') AS data,
            nullif(document_id, '') AS document_id, nullif(operation, '') AS operation),
        {_row_time_sql('"timestamp"')} AS row_time,
        CASE WHEN json_valid(data) THEN if(json_type(data) = 'OBJECT', data, NULL) END AS document
    FROM {table}"""


def _entry_fields_sql(log_query: str) -> str:
    balance = "customer_net_balance_after_transaction"
    return f"""SELECT *,
        {_cast_decimal_sql("amount_text", "FLOAT")} AS amount,
        {_cast_decimal_sql("amount_text", "DECIMAL(18, 2)")} AS money,
        {_cast_decimal_sql("balance_text", "FLOAT")} AS {balance},
        {_cast_decimal_sql("balance_text", "DECIMAL(18, 2)")} AS stated_balance,
        make_timestamp(creation_timestamp * 1000000::BIGINT)::DATE AS typed_day,
        date_trunc('month', typed_day)::DATE AS typed_month
    FROM (SELECT *, {_text("amount")} AS amount_text, {_text(balance)} AS balance_text,
        {_cast_int_sql(_text("creation_timestamp", "_seconds"))} AS creation_timestamp,
        {_cast_int_sql(_text("transaction_timestamp", "_seconds"))} AS transaction_timestamp,
        {_text("note")} AS note, {_text("transaction_type")} AS transaction_type,
        {_text("type")} AS type, {_text("user_id")} AS user_id,
        {_text("customer_id")} AS customer_id,
        {_cast_int_sql(_text("reminder", "due", "_seconds"))} AS reminder_due
    FROM ({log_query}))"""


def _latest_changes_sql(table: str) -> str:
    return f"""SELECT * FROM {table}
    WHERE document_id IS NOT NULL AND (document IS NOT NULL OR operation = 'DELETE')
    QUALIFY row_number() OVER (
        PARTITION BY document_id ORDER BY row_time DESC NULLS LAST, event_id DESC) = 1"""


TYPED_SOURCE_CTES = rf"""
WITH RECURSIVE
ledger_rows AS ({_entry_fields_sql(_change_log_sql("raw_transactions"))}),
entries AS (SELECT * FROM ledger_rows WHERE document IS NOT NULL),
distinct_entries AS (SELECT DISTINCT * FROM entries),
live_entries AS (
    SELECT * FROM ({_latest_changes_sql("ledger_rows")}) WHERE operation IS DISTINCT FROM 'DELETE'),
profile_rows AS (
    SELECT *, {_text("id")} AS id,
        {_cast_int_sql(_text("user_last_activity", "_seconds"))} AS user_last_activity,
        {_cast_int_sql(_text("user_signup_date", "_seconds"))} AS user_signup_date,
        {_cast_decimal_sql(_text("rating", "stars"), "FLOAT")} AS rating,
        {_text("business_name")} AS business_name, {_text("businesss_type")} AS business_type
    FROM ({_change_log_sql("raw_users")})),
snapshots AS (SELECT * FROM profile_rows WHERE document IS NOT NULL),
distinct_snapshots AS (SELECT DISTINCT * FROM snapshots),
last_profile_changes AS ({_latest_changes_sql("profile_rows")}),
app_events AS (
    SELECT row_id, nullif(COLUMNS(* EXCLUDE row_id), ''), {_row_time_sql("event_timestamp")} AS row_time
    FROM raw_analytics),
user_events AS (SELECT * FROM app_events WHERE user_id IS NOT NULL AND row_time IS NOT NULL),
first_devices AS (
    SELECT user_id, device_language AS language, city_geoip AS city, app_version,
        device_model AS phone_model
    FROM app_events WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_id) = 1),
readable_rows AS (
    SELECT 'raw_users' AS source, event_id, row_time, document FROM snapshots
    UNION ALL SELECT 'raw_transactions', event_id, row_time, document FROM entries),
requested_fields AS (
    SELECT *, json_extract_string(found, '$') AS text,
        if(dtype = 'string', text, NULL) AS string_value,
        if(dtype = 'int', {_cast_int_sql("text")}, NULL) AS int_value,
        if(dtype = 'float', {_cast_decimal_sql("text", "FLOAT")}, NULL) AS float_value
    FROM (SELECT field_name, dtype, event_id, if(key_path = [], NULL, {_json_value_sql("key_path")}) AS found
          FROM field_specs JOIN readable_rows ON source = source_table)),
nodes AS (
    SELECT DISTINCT source, event_id, row_time, []::VARCHAR[] AS path, []::INT[] AS place,
        document AS node
    FROM readable_rows
    UNION ALL
    SELECT source, event_id, row_time, path || [child],
        place || [list_position(json_keys(document), child)], {_json_value_sql("[child]")}
    FROM (SELECT *, node AS document, unnest(list_distinct(json_keys(node))) AS child
          FROM nodes WHERE json_type(node) = 'OBJECT')),
members AS (
    SELECT *, json_type(node) AS json_kind, json_extract_string(node, '$') AS text,
        {_cast_decimal_sql("text", "FLOAT")} AS as_float, {_cast_int_sql("text")} AS as_int
    FROM nodes WHERE path != []),
profile_members AS (SELECT * FROM members WHERE source = 'raw_users'),
file_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, list_transform(
        regexp_extract_all(',' || unnest(lines), ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%',
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')) AS fields
    FROM (SELECT file_id, regexp_extract_all(regexp_replace(body, '^\x{{FEFF}}', ''),
                 '(?:"[^"]*"?|[^"\r\n]|\r$)+') AS lines FROM export_files)),
file_records AS (
    SELECT file_id, line.record_no, head.fields AS header,
        line.fields[list_position(header, 'event_id')] AS event_id,
        line.fields[list_position(header, 'timestamp')] AS "timestamp",
        line.fields[list_position(header, 'parent_path')] AS parent_path,
        line.fields[list_position(header, 'document_id')] AS document_id,
        line.fields[list_position(header, 'operation')] AS operation,
        line.fields[list_position(header, 'data')] AS data,
        ['short', 'ok', 'long'][sign(len(line.fields) - len(header)) + 2] AS shape
    FROM file_lines AS line JOIN file_lines AS head USING (file_id)
    WHERE line.record_no > 0 AND head.record_no = 0),
delivered_rows AS ({_entry_fields_sql(_change_log_sql("file_records"))})
"""


def build_statement(package: str, name: str) -> str:
    """Build the full statement for a package's `sql/<name>.sql`, including the shared CTEs."""
    return f"{TYPED_SOURCE_CTES}SELECT * FROM {_load_subquery(package, name)}"


def _load_subquery(package: str, name: str) -> str:
    """Load a SQL file as a subquery, recursively expanding ${name} and ${package:name}."""
    query = files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    expanded = _QUERY_REFERENCE_PATTERN.sub(
        lambda match: _load_subquery(match[1] or package, match[2]), query
    )
    return f"(\n{expanded})"
