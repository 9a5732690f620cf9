"""Predict each user's probability of churning or upgrading after a cutoff date.

A logistic regression is trained on snapshots from earlier dates whose labels are known by the
cutoff, so no data from the cutoff onward leaks into the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    size,
    struct,
    when,
)

from playmart.functions.calendar import utc_date
from playmart.operators.constraints import where_not_null
from playmart.scratch import materialize

# Pages whose share of a user's events is a signal of user satisfaction.
_FEATURE_PAGES = ("Advert", "Dislike", "DowngradeDone", "Error", "Like", "UpgradeOffer")
_FEATURES = (
    "idle",
    "tenure",
    "days_in_week",
    "days_in_month",
    "events_in_month",
    "regularity",
    "is_free",
    *(f"{page}_share" for page in _FEATURE_PAGES),
)
_REGULARIZATION = 0.03
# Pseudo-counts added to a user's events and days to shrink new users' rates toward zero.
_PRIOR_EVENTS, _PRIOR_DAYS = 10, 7


@dataclass(frozen=True)
class Outcome:
    """A binary prediction target observed after a snapshot date.

    Attributes:
        name: Name of the label column in the output.
        horizon_days: Length of the prediction window in days.
        eligible: SQL predicate over a user's features that selects the eligible users.
        happened: SQL label expression over ``later_events`` and ``later_upgrades``, both counted
            within the horizon.
    """

    name: str
    horizon_days: int
    eligible: str
    happened: str


CHURN = Outcome(
    "churned", 14, eligible="days_in_month > 0", happened="later_events = 0"
)
UPGRADE = Outcome("upgraded", 28, eligible="is_free = 1", happened="later_upgrades > 0")


def predict(
    events: DataFrame,
    outcome: Outcome,
    cutoff: date,
    model_path: str,
    training_weeks: int = 3,
) -> DataFrame:
    """Return each eligible user's ``probability`` at the start of ``cutoff`` and actual outcome.

    ``training_weeks`` limits the training set to that many weekly snapshots, each with one row per
    eligible user. The latest is one horizon before the cutoff. Features always use a user's full
    history. The fitted model is saved to ``model_path``, which must not exist yet.
    """
    last_train_date = cutoff - timedelta(days=outcome.horizon_days)
    train_dates = [
        last_train_date - timedelta(weeks=weeks) for weeks in range(training_weeks)
    ]
    snapshots = materialize(
        build_user_features(events, [cutoff, *train_dates], outcome.horizon_days)
        .filter(outcome.eligible)
        .select(
            "user_id", "as_of", *_FEATURES, expr(outcome.happened).alias(outcome.name)
        ),
        "cases",
    )
    model = _fit(snapshots.filter(col("as_of") < cutoff), outcome.name)
    model.save(model_path)
    return model.transform(snapshots.filter(col("as_of") == cutoff)).select(
        "user_id", outcome.name, vector_to_array("probability")[1].alias("probability")
    )


def build_user_features(
    events: DataFrame, dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build features and outcome counts as of each of ``dates``, for users with earlier events."""
    pages = (*_FEATURE_PAGES, "UpgradeDone")
    daily_activity = (
        where_not_null(events, "user_id", "ts")
        .groupBy("user_id", utc_date("ts").alias("day"), "level")
        .agg(
            count("*").alias("events"),
            F.max("ts").alias("ts"),
            *(count_if(col("page") == page).alias(page) for page in pages),
        )
    )
    age = col("age")
    is_past = age > 0
    in_horizon = age.between(1 - horizon_days, 0)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    def count_active_days(lookback_days: int) -> Column:
        return size(F.filter("ages", lambda days_ago: days_ago <= lookback_days))

    last_level = F.max(when(is_past & isnotnull("level"), struct("ts", "level")))[
        "level"
    ]
    smoothed_total = sum_if("events", is_past) + _PRIOR_EVENTS
    return (
        daily_activity.repartition("user_id")
        .withColumn("as_of", explode(array(*map(lit, dates))))
        .withColumn("age", datediff("as_of", "day"))
        .groupBy("user_id", "as_of")
        .agg(
            collect_set(when(is_past, age)).alias("ages"),
            log1p(sum_if("events", age.between(1, 28))).alias("events_in_month"),
            last_level.eqNullSafe("free").cast("double").alias("is_free"),
            *(
                (sum_if(p, is_past) / smoothed_total).alias(f"{p}_share")
                for p in _FEATURE_PAGES
            ),
            sum_if("events", in_horizon).alias("later_events"),
            sum_if("UpgradeDone", in_horizon).alias("later_upgrades"),
        )
        .filter(size("ages") > 0)
        .withColumns(
            {
                "idle": log(array_min("ages")),
                "tenure": log(array_max("ages")),
                "days_in_week": log1p(count_active_days(7)),
                "days_in_month": log1p(count_active_days(28)),
                "regularity": log(size("ages") / (array_max("ages") + _PRIOR_DAYS)),
            }
        )
        .drop("ages")
    )


def _fit(examples: DataFrame, label_col: str) -> PipelineModel:
    # Add one all-zero row per class so the fit is defined even if either class is missing.
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in _FEATURES), "double(id) AS label"
    )
    labelled = examples.select(*_FEATURES, col(label_col).cast("double").alias("label"))
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    lr = LogisticRegression(regParam=_REGULARIZATION, family="binomial")
    lr_model = lr.fit(assembler.transform(labelled.unionByName(dummy_rows)))
    return PipelineModel([assembler, lr_model])
