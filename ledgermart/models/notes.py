"""Classify entries by type from their note text."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import in_utc
from ledgermart.models.training import fit_and_save
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize, save

WORD_BUCKETS = 2**16

# A token is a run of letters and digits in any script, or a single symbol such as an emoji.
_WORD = r"[\p{L}\p{M}\p{N}]++|\p{So}"


def predict_entry_types(
    raw_transactions: DataFrame, train_before: datetime, folder: str
) -> DataFrame:
    """Train on labelled notes stored before `train_before` and classify all other notes.

    The model is naive Bayes over each note's distinct tokens. Writes the `model`, the `predictions`
    and their `accuracy` to `folder`, and returns the predictions.
    """
    is_training = F.isnotnull("type") & (
        F.col("row_time") < F.lit(in_utc(train_before))
    )
    notes = materialize(
        records.get_live_documents(raw_transactions, schemas.NOTE, schemas.ENTRY_TYPE)
        .where("note != ''")
        .select(
            "document_id",
            F.col("type").alias("actual_type"),
            F.array_distinct(
                F.regexp_extract_all(F.lower("note"), F.lit(_WORD), 0)
            ).alias("words"),
            is_training.eqNullSafe(True).alias("is_example"),
        )
    )
    train_df = notes.where("is_example")
    scoring_df = notes.where("NOT is_example")

    indexer = StringIndexer(inputCol="actual_type", outputCol="label").fit(train_df)
    if len(indexer.labels) < 2:
        label_literal = (
            f"X'{indexer.labels[0].encode().hex()}'" if indexer.labels else "NULL"
        )
        fallback_sql = (
            f"SELECT *, string({label_literal}) AS predicted_type FROM __THIS__"
        )
        stages = [SQLTransformer(statement=fallback_sql)]
    else:
        stages = [
            HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS),
            NaiveBayes(smoothing=0.001),
            IndexToString(
                inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
            ),
        ]
    model = fit_and_save(
        Pipeline(stages=stages), indexer.transform(train_df), f"{folder}/model"
    )
    scored_df = model.transform(scoring_df)
    columns = ["document_id", "actual_type", "predicted_type"]
    predictions = save(scored_df.select(*columns), f"{folder}/predictions")
    save(accuracy_per_type(predictions), f"{folder}/accuracy")
    return predictions


def accuracy_per_type(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy for each actual type, ignoring unlabelled entries."""
    return (
        predictions.where("actual_type IS NOT NULL")
        .groupBy("actual_type")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("avg(int(predicted_type <=> actual_type)) AS accuracy"),
        )
    )
