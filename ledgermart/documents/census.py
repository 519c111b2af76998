"""Profile the paths and value types in JSON documents, including when each was seen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.json_tree import extract_structure
from ledgermart.functions.times import parse_time
from ledgermart.storage.workspace import materialize


def path_census(change_log: DataFrame) -> DataFrame:
    """Return the document count and first/last seen times per JSON Pointer and value type.

    Most documents share their structure with many others, so only a hash of each document's
    structure is shuffled and counted. The distinct structures are then exploded into paths.
    """
    events = change_log.select(
        "event_id",
        parse_time(F.col("timestamp")).alias("row_time"),
        extract_structure(F.col("data")).alias("outline"),
    )
    events = materialize(events.withColumn("digest", F.unhex(F.md5("outline"))))
    structure_stats = (
        events.drop("outline")
        .distinct()
        .groupBy("digest")
        .agg(
            F.count("*").alias("documents"),
            F.min("row_time").alias("first_seen"),
            F.max("row_time").alias("last_seen"),
        )
        .join(events.select("digest", "outline").distinct(), "digest")
    )
    path_types = F.explode(F.from_json("outline", "map<string, string>")).alias(
        "path", "kind"
    )
    return (
        structure_stats.select("*", path_types)
        .groupBy("path", "kind")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
