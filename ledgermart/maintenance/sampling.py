"""Sample users deterministically, keeping all their rows, to build small test inputs for jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.fields import extract_json_fields
from ledgermart.sources.schemas import Source


def is_sampled(user_id: Column, fraction: float, seed: int) -> Column:
    """Return whether a user is sampled. Only the ID and seed are hashed, so all sources agree."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, not {fraction}")
    user_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), user_id), 11)
    return user_id.isNotNull() & (user_hash < int(fraction * 2**53))


def with_owner(raw_df: DataFrame, source: Source) -> DataFrame:
    """Add each raw row's user ID as `owner`, dropping rows that cannot be parsed."""
    if not source.fields:
        return raw_df.withColumn("owner", F.nullif(source.user_column, F.lit("")))
    spec = next(spec for spec in source.fields if spec.name == source.user_column)
    return extract_json_fields(raw_df, [spec]).withColumnRenamed(spec.name, "owner")


def sample_source(
    raw_df: DataFrame, source: Source, fraction: float, seed: int
) -> DataFrame:
    """Filter a source to the sampled users without a shuffle, preserving its raw schema."""
    return (
        with_owner(raw_df, source)
        .where(is_sampled(F.col("owner"), fraction, seed))
        .drop("owner")
    )
