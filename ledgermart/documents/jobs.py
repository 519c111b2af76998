"""Jobs that profile and flatten the JSON documents in a directory of raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgermart.documents import attributes, census, diffs, flatten, requested, wide
from ledgermart.operators.fields import FieldSpec, trace_field
from ledgermart.operators.shape import union_with_label
from ledgermart.sources import records
from ledgermart.sources.tables import RawTables
from ledgermart.storage.workspace import resolve_output_folder, save

CARD_LATITUDE = FieldSpec("lat", ("business_card", "coordinates", "lat"), "float")
OPTIONAL_PROFILE_FIELDS = (
    FieldSpec("stars", ("rating", "stars"), "float", default=-1),
    FieldSpec(
        "alternate_mobile_no",
        ("business_card", "alternate_mobile_no"),
        default="unknown",
    ),
    FieldSpec(
        "quiet_from",
        ("settings", "reminders", "sms", "quiet", "from", "hour"),
        "int",
        default=21,
    ),
)


def json_shred_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each field in the spec table as a typed value from every document in its source."""
    raw_tables = RawTables(spark, data_dir)
    return requested.requested_values(raw_tables.change_logs, raw_tables.field_specs)


def field_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, nulls and conversion failures for each field in the spec table."""
    raw_tables = RawTables(spark, data_dir)
    return requested.summarize_conformance(
        raw_tables.change_logs, raw_tables.field_specs
    )


def json_path_strict(
    spark: SparkSession, data_dir: str, spec: FieldSpec = CARD_LATITUDE
) -> DataFrame:
    """Extract one field from each profile snapshot, reporting the key where any lookup failed.

    If the spec is `required`, the job fails on the first missing path instead.
    """
    traced_df = trace_field(
        RawTables(spark, data_dir).users.select("event_id", "data"), spec
    )
    return traced_df.drop("data").distinct()


def json_path_default(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[FieldSpec] = OPTIONAL_PROFILE_FIELDS,
) -> DataFrame:
    """Extract optional fields from each profile snapshot, using defaults for missing fields."""
    return records.deduplicate_documents(RawTables(spark, data_dir).users, *specs)


def flatten_full_path(
    spark: SparkSession, data_dir: str, separator: str = "_", prefix: str = ""
) -> DataFrame:
    """Flatten each profile snapshot, naming leaves by full path with an optional `prefix`."""
    profiles = _read_profile_json(spark, data_dir)
    return flatten.flatten_by_path(profiles, ["event_id"], separator, prefix=prefix)


def flatten_parent_prefix(
    spark: SparkSession, data_dir: str, top_prefix: str = "_"
) -> DataFrame:
    """Flatten each profile snapshot into value lists named by immediate parent and leaf key."""
    return flatten.flatten_by_parent(
        _read_profile_json(spark, data_dir), ["event_id"], top_prefix
    )


def flatten_users_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = "_",
) -> DataFrame:
    """Publish the profile snapshots as a wide table with one typed column per leaf path."""
    wide_df = wide.flatten_wide(
        _read_profile_json(spark, data_dir), ["event_id"], separator
    )
    return save(
        wide_df, f"{resolve_output_folder(spark, output_dir, 'published')}/users_wide"
    )


def account_attribute_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile_prefix: str = "profile",
    entry_prefix: str = "last_entry",
    separator: str = "_",
) -> DataFrame:
    """Export each open account's profile and latest entry as one flat list of attributes."""
    raw_tables = RawTables(spark, data_dir)
    attributes_df = attributes.account_attributes(
        raw_tables.users,
        raw_tables.transactions,
        profile_prefix,
        entry_prefix,
        separator,
    )
    return save(
        attributes_df,
        f"{resolve_output_folder(spark, output_dir, 'export')}/account_attributes",
    )


def json_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in both change logs, with first/last seen times."""
    logs = RawTables(spark, data_dir).change_logs
    return union_with_label(
        {table: census.path_census(log) for table, log in logs.items()}, "source"
    )


def user_document_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field-level diffs between consecutive snapshots of each profile."""
    return diffs.diff_document_versions(RawTables(spark, data_dir).users)


def _read_profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).users.select("event_id", "data").distinct()
