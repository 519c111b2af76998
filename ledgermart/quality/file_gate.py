"""File-level validation: accept or reject each delivered file in full to prevent partial loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.fields import extract_json_fields
from ledgermart.operators.joins import skew_safe_join
from ledgermart.sources.deliveries import body_digest, parse_file_records


def file_verdicts(files: DataFrame) -> DataFrame:
    """Validate each file and return its `records` count, `bad_records` count and `verdict`.

    A record is bad if its field count differs from the header's, or if it is not a delete and has
    no parseable document. The verdict is the first match among: empty; duplicate (identical content
    landed earlier); bad_header (missing timestamp or data column); rejected (any bad record);
    accepted.
    """
    parsed_df = extract_json_fields(
        parse_file_records(files, ["operation", "data"]), [], on_unreadable="flag"
    )
    is_bad = F.expr("shape != 'ok' OR NOT (readable OR operation <=> 'DELETE')")
    has_columns = F.array_contains("header", "timestamp") & F.array_contains(
        "header", "data"
    )
    file_stats = parsed_df.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count_if(is_bad).alias("bad_records"),
        F.every(has_columns).alias("has_columns"),
    )
    file_digests = files.select("file_id", "landed_at", body_digest())
    originals = file_digests.groupBy("digest").agg(
        F.min_by("file_id", F.struct("landed_at", "file_id")).alias("original_id")
    )
    verdict = F.expr("""CASE WHEN records = 0 THEN 'empty'
                WHEN file_id != original_id THEN 'duplicate'
                WHEN NOT has_columns THEN 'bad_header'
                WHEN bad_records > 0 THEN 'rejected'
                ELSE 'accepted' END""")
    return (
        skew_safe_join(file_digests, originals, ["digest"])
        .join(file_stats, "file_id", "left")
        .fillna(0, ["records", "bad_records"])
        .select("file_id", "records", "bad_records", verdict.alias("verdict"))
    )


def get_accepted_records(files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return all records from the accepted files."""
    accepted_files = files.join(
        verdicts.where("verdict = 'accepted'"), "file_id", "left_semi"
    )
    return parse_file_records(accepted_files).drop("header", "shape")


def get_rejected_files(files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the files that were not accepted, with their full content and verdict."""
    return files.join(verdicts.where("verdict != 'accepted'"), "file_id")
