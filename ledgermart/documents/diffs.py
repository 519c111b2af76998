"""Build a field-level audit trail of document changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.documents.flatten import leaves_by_pointer, with_leaves
from ledgermart.functions.times import parse_time
from ledgermart.operators.ordered import lag, add_window_columns
from ledgermart.sources import records


def diff_document_versions(change_log: DataFrame) -> DataFrame:
    """Return one row per leaf added, removed or changed in each document version.

    Leaves are compared as text, so differences in key order, escaping, whitespace and quotes
    around numbers are ignored. A document's first version produces no rows.
    """
    events = change_log.where("document_id != ''").select(
        "event_id", "document_id", "timestamp", "data"
    )
    versions = with_leaves(events.distinct()).select(
        "event_id",
        "document_id",
        parse_time(F.col("timestamp")).alias("row_time"),
        leaves_by_pointer().alias("new"),
    )
    version_pairs = add_window_columns(
        versions, ["document_id"], records.LOG_ORDER, old=lag(F.col("new"))
    )
    diffs = F.array_compact(F.map_values(F.map_zip_with("old", "new", _diff_leaf)))
    return version_pairs.select("event_id", "document_id", F.inline(diffs)).select(
        "event_id", "path", "document_id", "change", "old_value", "new_value"
    )


def _diff_leaf(path: Column, old: Column, new: Column) -> Column:
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff = F.struct(
        path.alias("path"),
        change_type.alias("change"),
        old["text"].alias("old_value"),
        new["text"].alias("new_value"),
    )
    return F.when(
        old.isNull() | new.isNull() | ~old["text"].eqNullSafe(new["text"]), diff
    )
