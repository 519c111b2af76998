"""Extract and validate the fields that analysts request in a spec table.

Specs are handled as data, so the query plan is the same for any number of them. Each change log's
specs are aggregated into one array, all paths are resolved in a single lookup per document, and
values are converted after being exploded into rows.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions import json_text
from ledgermart.functions.conversions import convert
from ledgermart.operators.shape import with_pushdown_barrier

VALUE_TYPES = ("string", "int", "float")
OUTCOMES = ("missing", "json_null", "converted", "failed")


def requested_values(
    logs: Mapping[str, DataFrame], field_specs: DataFrame
) -> DataFrame:
    """Return one row per spec and parseable document, with the value in the column for its type.

    `logs` maps table names to change logs. Specs for any other table produce no rows.
    """
    fields_df = _look_up_fields(logs, field_specs, repeats=False)
    return fields_df.select("field_name", "event_id", *_typed_values())


def summarize_conformance(
    logs: Mapping[str, DataFrame], field_specs: DataFrame
) -> DataFrame:
    """Count documents per spec where the field is missing, null, converted or fails to convert."""
    is_converted = reduce(or_, (value.isNotNull() for value in _typed_values()))
    outcome = (
        F.when(~F.col("present"), "missing")
        .when(F.isnull("text"), "json_null")
        .when(is_converted, "converted")
        .otherwise("failed")
    )
    outcome_counts = (
        _look_up_fields(logs, field_specs, repeats=True)
        .groupBy("field_name", outcome.alias("outcome"))
        .agg(F.count("*").alias("documents"), F.min("event_id").alias("first_event"))
    )
    outcome_aggs = [
        F.expr(f"sum(if(outcome = '{name}', documents, 0)) AS {name}")
        for name in OUTCOMES
    ]
    return (
        field_specs.join(outcome_counts, "field_name", "left")
        .groupBy("field_name")
        .agg(
            F.expr("zeroifnull(sum(documents)) AS documents"),
            *outcome_aggs,
            F.expr(
                "min(if(outcome = 'failed', first_event, NULL)) AS first_failed_event"
            ),
        )
    )


def _look_up_fields(
    logs: Mapping[str, DataFrame], field_specs: DataFrame, repeats: bool
) -> DataFrame:
    """Return a `present` flag and the value's `text` for each spec and parseable document."""

    def build_field_result(spec: Column, lookup: Column) -> Column:
        is_present = (F.size(spec["key_path"]) > 0) & (
            lookup["status"] == json_text.FOUND
        )
        result = spec.dropFields("key_path").withField("text", lookup["text"])
        return result.withField("present", is_present.eqNullSafe(True))

    def extract_from_log(table: str) -> DataFrame:
        table_specs = field_specs.where(F.col("source_table") == table)
        specs_agg = F.sort_array(
            F.collect_list(F.struct("field_name", "dtype", "key_path"))
        )
        specs = table_specs.select(specs_agg).scalar()
        events = logs[table].select("event_id", "data", specs.alias("specs"))
        lookups = json_text.look_up(F.col("data"), F.col("specs.key_path"))
        documents = with_pushdown_barrier(events, {"found": lookups}).where(
            "found IS NOT NULL"
        )
        documents = documents.select("event_id", "found")
        if not repeats:
            documents = documents.distinct()
        return documents.withColumn("specs", specs).select(
            "event_id", F.inline(F.zip_with("specs", "found", build_field_result))
        )

    return reduce(DataFrame.union, map(extract_from_log, logs))


def _typed_values() -> list[Column]:
    return [
        F.when(F.col("dtype") == dtype, convert(F.col("text"), dtype)).alias(
            f"{dtype}_value"
        )
        for dtype in VALUE_TYPES
    ]
