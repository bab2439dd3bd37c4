"""Prediction of an account's next trade type.

The model is a Markov chain with back-off, stored as a table. It predicts from the last two types
when one next type is significantly more frequent than the others. Otherwise it backs off to the
last type, then to the most frequent type overall.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillwork.functions.times import utc_date
from rillwork.jobs.trades.patterns import ACCOUNT_KEY, TIME_ORDER, read_valid_trades
from rillwork.plans.joins import lookup_join
from rillwork.plans.scratch import materialize, create_scratch_folder
from rillwork.plans.timeline import Timeline

# For a two-type context, the top next type must lead the runner-up by this many standard errors.
MIN_LEAD = 4

MODEL_SCHEMA = "context array<string>, predicted_type string, wins bigint"


def with_previous_types(trades: DataFrame) -> DataFrame:
    """Add the account's previous two trade types as `last` and `second_last`."""
    timeline = Timeline.of(trades, ACCOUNT_KEY, TIME_ORDER)
    return timeline.preceding(last="trade_type").preceding(second_last="last").rows


def fit_next_type_model(history: DataFrame, model_path: str) -> None:
    """Save the most frequent next type for each context, breaking ties alphabetically."""
    examples = history.select(
        F.explode(F.array(*_build_context_columns())).alias("context"), "trade_type"
    )
    transition_counts = examples.dropna().groupBy("context", "trade_type").count()
    rank_window = Window.partitionBy("context").orderBy(F.desc("count"), "trade_type")
    top_two = transition_counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).where("place <= 2")
    model = top_two.groupBy("context").agg(
        F.min_by("trade_type", "place").alias("predicted_type"),
        F.max("count").alias("wins"),
        F.sum("count").alias("contests"),
    )
    significance_filter = (
        f"size(context) < 2 OR 2 * wins - contests > {MIN_LEAD} * sqrt(contests)"
    )
    model.where(significance_filter).drop("contests").write.parquet(model_path)


def predict_next_type(history: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_type` using the longest matching context in the saved model."""
    model = history.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path)
    prediction_columns = []
    for index, context in enumerate(_build_context_columns()):
        prediction_columns.append(f"_guess{index}")
        lookup = model.select(
            "context", F.col("predicted_type").alias(prediction_columns[-1])
        )
        history = lookup_join(
            history.withColumn("context", context), lookup, ["context"], "left"
        )
    return history.withColumn("predicted_type", F.coalesce(*prediction_columns)).drop(
        "context", *prediction_columns
    )


def learned_next_trade_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and return actual and predicted types for the latest day's trades."""
    trades = read_valid_trades(spark, data_dir).where("trade_type IS NOT NULL")
    day = F.unix_date(utc_date("event_time"))
    [latest_day] = trades.agg(F.max(day)).first()
    history = materialize(with_previous_types(trades))

    model_path = f"{create_scratch_folder(spark, 'next-type')}/model"
    fit_next_type_model(history.where(day < latest_day), model_path)
    holdout = history.where(day == latest_day).where("last IS NOT NULL")
    predictions = predict_next_type(holdout, model_path)
    return predictions.selectExpr(
        "event_id", "trade_type AS actual_type", "predicted_type"
    )


def _build_context_columns() -> list[Column]:
    """Return context columns from longest to shortest, null where the history is too short."""
    return [
        F.expr("if(second_last IS NULL, NULL, array(second_last, last))"),
        F.expr("if(last IS NULL, NULL, array(last))"),
        F.array().cast("array<string>"),
    ]
