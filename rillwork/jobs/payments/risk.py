"""Predict the probability that a payment is disputed using Spark ML logistic regression."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import utc_date
from rillwork.jobs.payments.discounts import with_recent_actions
from rillwork.plans.scratch import materialize, create_scratch_folder
from rillwork.sources.bounded import from_records
from rillwork.sources.tables import read_table


@dataclass(frozen=True)
class PiecewiseLinearFeature:
    """A numeric feature with a piecewise linear encoding over `knots`.

    The encoding lets the model fit thresholds and plateaus, and clips outliers to the outermost
    knots. Values are rounded up to a multiple of `grain`.
    """

    value: str
    grain: float
    knots: tuple[float, ...]

    def ramps(self) -> list[Column]:
        """Return one feature per pair of adjacent knots, rising from 0 to 1 between them."""
        quantized = f"ceil({self.value} / {self.grain}D) * {self.grain}D"
        return [
            F.expr(f"least(greatest({quantized} - {low}D, 0D) / {high - low}D, 1D)")
            for low, high in pairwise(self.knots)
        ]


PIECEWISE_FEATURES = {
    "activity": PiecewiseLinearFeature(
        "log2(1 + recent_actions)", 0.5, (0, 3, 4, 5, 6, 7, 9, 14)
    ),
    "price": PiecewiseLinearFeature(
        "log2(1 + greatest(double(price), 0))", 0.25, (0, 4, 7, 10, 14)
    ),
    "discount": PiecewiseLinearFeature(
        "least(double(discount), 1)", 0.125, (0, 0.25, 0.5, 0.625, 0.75, 1)
    ),
}
CHANNEL_BUCKETS = 64
MAX_ITERATIONS = 30

# Regularization strength as an equivalent number of payments, so its effect shrinks as data grows.
PRIOR_STRENGTH = 10


def fit_risk_model(payments: DataFrame, model_path: str) -> None:
    """Fit a model on the labelled payments and save it. The input must have `recent_actions`.

    Payments with identical features are aggregated into one weighted example, so the input is
    scanned once and the optimizer iterates over a table that does not grow with it.
    """
    features = _build_feature_columns()
    labelled = payments.where("disputed IS NOT NULL").withColumns(features)
    examples = labelled.groupBy(
        *features, "channel", F.expr("double(disputed) AS label")
    ).count()
    # Add one all-zero example per label so the model is defined even if a label never occurs.
    pseudo_counts = [(0.0, 1), (1.0, 1)]
    smoothing = from_records(
        payments.sparkSession, pseudo_counts, "label double, count long"
    )
    examples = examples.unionByName(smoothing, allowMissingColumns=True).fillna(0)
    examples = materialize(examples.hint("rebalance"))
    [total] = examples.agg(F.sum("count")).first()

    stages = [
        FeatureHasher(
            inputCols=["channel"], outputCol="channels", numFeatures=CHANNEL_BUCKETS
        ),
        VectorAssembler(inputCols=[*features, "channels"], outputCol="features"),
        LogisticRegression(
            weightCol="count",
            regParam=PRIOR_STRENGTH / total,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        ),
    ]
    Pipeline(stages=stages).fit(examples).save(model_path)


def score_risk(payments: DataFrame, model_path: str) -> DataFrame:
    """Add a `risk` score from a saved model. The input must have `recent_actions`."""
    scored = PipelineModel.load(model_path).transform(
        payments.withColumns(_build_feature_columns())
    )
    return scored.select(
        *payments.columns, vector_to_array("probability")[1].alias("risk")
    )


def learned_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest day's payments with a model trained on all earlier days."""
    payments = read_table(spark, data_dir, "payments")
    day = F.unix_date(utc_date("paid_at"))
    [latest_day] = payments.agg(F.max(day)).first()
    actions = read_table(spark, data_dir, "user_actions")
    enriched = materialize(with_recent_actions(payments.drop("price_limit"), actions))

    model_path = f"{create_scratch_folder(spark, 'risk')}/model"
    fit_risk_model(enriched.where(day < latest_day), model_path)
    scored = score_risk(enriched.where(day == latest_day).drop("disputed"), model_path)
    return scored.select("payment_id", "recent_actions", "risk")


def _build_feature_columns() -> dict[str, Column]:
    return {
        f"{name}_{index}": ramp
        for name, feature in PIECEWISE_FEATURES.items()
        for index, ramp in enumerate(feature.ramps())
    }
