"""Cluster users by entry count, GMV, credit share and number of active months."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import epoch_month
from ledgermart.models.training import assemble_features, fit_and_save
from ledgermart.plans.customers import LEDGER_FIELDS
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize

FEATURES = ("log_entries", "log_gmv", "credit_share", "active_months")


def build_ledger_features(raw_transactions: DataFrame) -> DataFrame:
    """Build clustering features for every user with non-deleted entries."""
    monthly_totals = (
        records.get_live_documents(
            raw_transactions, *LEDGER_FIELDS, schemas.CREATION_TIME
        )
        .where("user_id IS NOT NULL")
        .groupBy("user_id", epoch_month("creation_timestamp").alias("month"))
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count_if(transaction_type = 'credit') AS credits"),
            F.expr("sum(abs(amount)) AS gmv"),
        )
    )
    return monthly_totals.groupBy("user_id").agg(
        F.expr("log1p(sum(entries)) AS log_entries"),
        F.expr("log1p(zeroifnull(sum(gmv))) AS log_gmv"),
        F.expr("sum(credits) / sum(entries) AS credit_share"),
        F.expr("int(count(month)) AS active_months"),
    )


def segment_users(
    raw_transactions: DataFrame, num_segments: int, model_path: str
) -> DataFrame:
    """Segment users with k-means on standardised features and save the fitted pipeline."""
    user_features = materialize(build_ledger_features(raw_transactions))
    if user_features.isEmpty():
        return user_features.withColumn("segment", F.lit(0))
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled")
    kmeans = KMeans(
        k=num_segments,
        featuresCol="scaled",
        predictionCol="segment",
        maxIter=50,
        tol=0.01,
        seed=1,
    )
    vectors = user_features.select(assemble_features(FEATURES))
    model = fit_and_save(Pipeline(stages=[scaler, kmeans]), vectors, model_path)
    return assign_segments(user_features, model)


def assign_segments(user_features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `segment` predicted by a saved model to the output of `build_ledger_features`."""
    scored_df = model.transform(user_features.select("*", assemble_features(FEATURES)))
    return scored_df.select(*user_features.columns, "segment")
