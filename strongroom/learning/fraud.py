"""Fraud classifier trained on chargeback labels.

Features come from the payment itself, the payer's earlier payments and the merchant's baseline at
training time. No feature uses future data, so the same model serves batch and streaming jobs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log1p,
    nullif,
    struct,
    try_divide,
    when,
)

from strongroom.analytics.payments import completed, with_disputes
from strongroom.functions.text import trimmed_upper
from strongroom.functions.time import in_range, seconds_between
from strongroom.operators.joins import skew_join
from strongroom.operators.ordered import Lag, RunningSum, with_window_measures
from strongroom.operators.pick import last_per_key
from strongroom.schema import COUNTRIES, to_ddl, typed_columns
from strongroom.sources.scratch import materialize

NIGHT_END_HOUR = 5
REGULARIZATION = 0.002

OBSERVATION_COLUMNS = typed_columns(
    "transaction_id",
    "merchant_id",
    "status",
    "is_suspicious",
    payer="string",
    paid_at="timestamp_ntz",
    log_amount="double",
    country="string",
)

_HISTORY_FIELDS = {
    "previous": "struct<paid_at: timestamp_ntz, status: string, country: string>",
    "payments": "bigint",
    "log_amounts": "decimal(19,6)",
    **{f"in_{code}": "bigint" for code in COUNTRIES},
}
HISTORY_TYPE = f"struct<{to_ddl(_HISTORY_FIELDS)}>"


def to_observations(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the model's input columns. `payer` is the account ID, or else the customer ID."""
    derived_columns = {
        "payer": coalesce(nullif("account_id", lit("")), "customer_id"),
        "log_amount": log1p(F.abs("amount")),
        "country": trimmed_upper("customer_country"),
    }
    return payments.withColumns(derived_columns).select(
        *extra_columns, *OBSERVATION_COLUMNS
    )


def with_payer_history(
    observations: DataFrame,
    state: DataFrame | None = None,
    order_by: Sequence[str] = ("paid_at",),
) -> DataFrame:
    """Add `past`: the payer's previous payment by `order_by`, and totals over all earlier ones.

    To process incrementally, pass `latest_per_payer` of the previous result as `state`. That
    single row per payer fully summarizes the payer's history.
    """
    rows = observations.selectExpr("*", f"cast(null as {HISTORY_TYPE}) as past")
    rows = rows if state is None else rows.unionByName(state, allowMissingColumns=True)
    increments = {
        "payments": lit(1),
        # Sum as decimals so the result does not depend on partitioning.
        "log_amounts": col("log_amount").cast("decimal(9,6)"),
        **{f"in_{code}": expr(f"int(country <=> '{code}')") for code in COUNTRIES},
    }
    windowed = with_window_measures(
        rows.withColumn("is_new", isnull("past")),
        key=["payer"],
        order=["is_new", *order_by, "transaction_id"],
        previous=Lag(struct("paid_at", "status", "country")),
        **{
            name: RunningSum(value + expr(f"nvl(past.{name}, 0)"))
            for name, value in increments.items()
        },
    )
    prior_totals = (col(name) - value for name, value in increments.items())
    history = struct("previous", *prior_totals).cast(HISTORY_TYPE).alias("past")
    return materialize(windowed.filter("is_new").select(*observations.columns, history))


def latest_per_payer(rows: DataFrame) -> DataFrame:
    """Return the latest row per payer from the output of `with_payer_history`."""
    sequenced = rows.withColumn("turn", col("past.payments"))
    return last_per_key(sequenced, ["payer"], ["turn"]).drop("turn")


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. `_with_features` fills their nulls with 0."""
    gap_seconds = F.abs(seconds_between("past.previous.paid_at", "paid_at"))
    merchant_deviation = col("log_amount") - col("usual_log_amount")
    payer_deviation = col("log_amount") - try_divide(
        "past.log_amounts", "past.payments"
    )
    same_country_count = coalesce(
        *(when(col("country") == code, col(f"past.in_{code}")) for code in COUNTRIES)
    )

    def shift_and_clip(value: Column, low: float, high: float) -> Column:
        return least(greatest(value - low, lit(0.0)), lit(high - low))

    return {
        "flagged": col("is_suspicious"),
        "at_night": hour("paid_at") < NIGHT_END_HOUR,
        "within_two_minutes": gap_seconds <= 120,
        "within_ten_minutes": gap_seconds <= 600,
        "right_after_failure": (gap_seconds <= 600)
        & (col("past.previous.status") == "failed"),
        "changed_country": col("country") != col("past.previous.country"),
        "unfamiliar_country": 1 - (same_country_count + 1) / (col("past.payments") + 1),
        "above_merchant_usual": shift_and_clip(merchant_deviation, 0.5, 3.0),
        "far_above_merchant_usual": shift_and_clip(merchant_deviation, 3.5, 5.0),
        "above_payer_usual": shift_and_clip(payer_deviation, 0.5, 3.0),
    }


def _with_features(rows: DataFrame, merchant_norms: DataFrame) -> DataFrame:
    values = (
        coalesce(value.cast("double"), lit(0.0))
        for value in _feature_columns().values()
    )
    enriched = skew_join(rows, merchant_norms, ["merchant_id"], "left")
    return enriched.withColumn("features", array_to_vector(array(*values)))


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression model and the per-merchant mean log amounts used to train it."""

    classifier: LogisticRegressionModel
    merchant_norms: DataFrame

    @classmethod
    def train(
        cls, rows: DataFrame, chargebacks: DataFrame, until: datetime | None
    ) -> "FraudModel":
        """Train on completed payments from `with_payer_history`, using only data before `until`."""
        known_chargebacks = chargebacks.filter(in_range("filed_at", until=until))
        examples = completed(rows).filter(in_range("paid_at", until=until))
        mean_log_amount = avg(col("log_amount").cast("decimal(9,6)")).alias(
            "usual_log_amount"
        )
        merchant_norms = materialize(
            examples.groupBy("merchant_id").agg(mean_log_amount)
        )
        labelled = with_disputes(
            _with_features(examples, merchant_norms), known_chargebacks
        ).selectExpr("features", "double(is_fraud) as label", "1d as weight")
        # A weak prior of one low-weight row per class keeps the fit finite if a class is missing.
        zero_vector = array_to_vector(array_repeat(lit(0.0), len(_feature_columns())))
        prior_rows = rows.sparkSession.range(0, 2, 1, 1).select(
            zero_vector, "id", lit(0.01)
        )
        estimator = LogisticRegression(regParam=REGULARIZATION, weightCol="weight")
        return cls(
            estimator.fit(materialize(labelled.union(prior_rows))), merchant_norms
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load a saved model from `path`."""
        classifier = LogisticRegressionModel.load(f"{path}/classifier")
        return cls(classifier, spark.read.parquet(f"{path}/merchant_norms"))

    def save(self, path: str) -> None:
        """Write the model to a new location."""
        self.merchant_norms.write.parquet(f"{path}/merchant_norms")
        self.classifier.save(f"{path}/classifier")

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `fraud_score`, the predicted fraud probability, to rows from `with_payer_history`."""
        scored = self.classifier.transform(_with_features(rows, self.merchant_norms))
        return scored.select(
            *rows.columns, vector_to_array("probability")[1].alias("fraud_score")
        )
