"""Quarantine rows with unparseable documents, recording the reason instead of failing the run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.json_text import is_json_value
from ledgermart.operators.fields import READABLE_COLUMN, extract_json_fields
from ledgermart.sources.records import nullify_empty_strings
from ledgermart.storage.workspace import save_partitioned


def unreadable_reason() -> Column:
    """Classify an unreadable changelog row as deleted, missing, not_object or malformed."""
    data = F.col("data")
    return (
        F.when(F.col("operation") == "DELETE", "deleted")
        .when(data.isNull() | data.rlike(r"^[ \t\r\n]*+\z"), "missing")
        .when(is_json_value(data), "not_object")
        .otherwise("malformed")
    )


def quarantine_unreadable(changelog: DataFrame, path: str) -> DataFrame:
    """Write a log's rows to `route=readable` or `route=quarantine`, and return the latter."""
    is_readable = F.col(READABLE_COLUMN)
    routed = extract_json_fields(
        nullify_empty_strings(changelog), [], on_unreadable="flag"
    ).withColumns(
        {
            "reason": F.when(~is_readable, unreadable_reason()),
            "route": F.when(is_readable, "readable").otherwise("quarantine"),
        }
    )
    quarantined = save_partitioned(routed.drop(READABLE_COLUMN), "route", path).where(
        "route = 'quarantine'"
    )
    return quarantined.select("event_id", "document_id", "reason", "data")


def repair_documents(changelog: DataFrame) -> DataFrame:
    """Return unreadable documents that a single `repair` can fix, with the `repaired` text.

    Duplicate rows are dropped. Truncated documents are not repaired, since their values are lost.
    """
    flagged = extract_json_fields(
        changelog.select("event_id", "data"), [], on_unreadable="flag"
    )
    unreadable = (
        flagged.where(f"NOT {READABLE_COLUMN} AND data != ''")
        .select("event_id", "data")
        .distinct()
    )
    repairs = {
        "text_after_object": F.regexp_extract("data", r"(?s)^.*\}", 0),
        "single_quotes": F.translate("data", "'", '"'),
    }
    candidates = unreadable.withColumns(repairs).unpivot(
        unreadable.columns, [*repairs], "repair", "repaired"
    )
    return extract_json_fields(candidates, [], column="repaired")
