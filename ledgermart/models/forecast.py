"""Forecast each active user's monthly GMV from the preceding three months."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import utc_date
from ledgermart.models.training import (
    assemble_features,
    fit_and_save,
    add_prior_examples,
)
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize, save

HISTORY_MONTHS = 3
TRAINING_MONTHS = 6

_LAGS = range(1, HISTORY_MONTHS + 1)
# SQL expression for each feature, over the lagged monthly totals computed in `build_examples`.
FEATURES = {
    **{f"log_gmv_{lag}": f"log1p(gmv_{lag})" for lag in _LAGS},
    **{f"log_entries_{lag}": f"log1p(entries_{lag})" for lag in _LAGS},
    "log_gmv": f"log1p({' + '.join(f'gmv_{lag}' for lag in _LAGS)})",
    "idle": "idle_days",
    "log_idle": "ln(idle_days)",
}


def build_examples(raw_transactions: DataFrame, last_month: date) -> DataFrame:
    """Build one example per target `month` up to `last_month` and user active in its lookback."""
    created_entries = records.deduplicate_documents(
        raw_transactions.where("operation = 'CREATE'"),
        schemas.USER_ID,
        schemas.AMOUNT,
        keep=["row_time"],
    )
    monthly_totals = (
        records.drop_null_times(
            created_entries.where("user_id IS NOT NULL AND amount > 0")
        )
        .withColumn("day", utc_date("row_time"))
        .groupBy("user_id", F.trunc("day", "month").alias("active"))
        .agg(
            F.expr("sum(amount) gmv"),
            F.expr("count(*) entries"),
            F.expr("max(day) last_day"),
        )
    )
    end_month = F.lit(last_month)
    lagged = monthly_totals.withColumn("lag", F.explode(F.lit([0, *_LAGS])))
    totals = (
        lagged.withColumn("month", F.add_months("active", "lag"))
        .where(
            F.col("month").between(F.add_months(end_month, -TRAINING_MONTHS), end_month)
        )
        .groupBy("month", "user_id")
        .agg(
            *(
                F.expr(f"sum(if(lag = {lag}, gmv, 0)) AS gmv_{lag}")
                for lag in (0, *_LAGS)
            ),
            *(
                F.expr(f"sum(if(lag = {lag}, entries, 0)) AS entries_{lag}")
                for lag in _LAGS
            ),
            F.expr(
                "datediff(month, max(last_day) FILTER (WHERE lag > 0)) AS idle_days"
            ),
        )
    )
    feature_exprs = [f"double({expr}) AS {name}" for name, expr in FEATURES.items()]
    return totals.where("idle_days IS NOT NULL").selectExpr(
        "month",
        "user_id",
        "gmv_1 AS previous_gmv",
        "gmv_0 AS actual_gmv",
        *feature_exprs,
    )


def forecast_gmv(raw_transactions: DataFrame, month: date, folder: str) -> DataFrame:
    """Forecast GMV for `month` using ridge regression on log GMV, trained on earlier months.

    Writes the `model`, the `forecasts` and their `errors` to `folder`, and returns the forecasts.
    """
    month = month.replace(day=1)
    examples = materialize(build_examples(raw_transactions, month))
    train_df = examples.where(F.col("month") < month).withColumn(
        "label", F.log1p("actual_gmv")
    )
    estimator = LinearRegression(weightCol="weight", regParam=0.05, solver="normal")
    model = fit_and_save(
        estimator, add_prior_examples(train_df, list(FEATURES)), f"{folder}/model"
    )

    scoring_df = examples.where(F.col("month") == month).select(
        "*", assemble_features(list(FEATURES))
    )
    scored_df = model.transform(scoring_df).selectExpr(
        "user_id",
        "previous_gmv",
        "actual_gmv",
        "expm1(greatest(prediction, 0)) AS predicted_gmv",
    )
    forecasts = save(scored_df, f"{folder}/forecasts")
    save(evaluate_forecasts(forecasts), f"{folder}/errors")
    return forecasts


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSLE of the forecast and of the previous-month and best-constant baselines."""
    rmsle_template = "sqrt(avg(pow(log1p({}) - log1p(actual_gmv), 2)))"
    return forecasts.selectExpr(
        "count(*) AS users",
        f"{rmsle_template.format('predicted_gmv')} AS forecast_error",
        f"{rmsle_template.format('previous_gmv')} AS previous_month_error",
        "stddev_pop(log1p(actual_gmv)) AS best_constant_error",
    )
