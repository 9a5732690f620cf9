"""Audience reports based on distinct user counts.

Events are pre-aggregated to one row per user and day, week or month. This bounds each user's window
partition by the number of calendar periods, regardless of how active the account is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from playmart.functions.calendar import HOUR_MS, month_start, utc_date, week_start
from playmart.operators.constraints import where_not_null
from playmart.operators.joins import spread_join, union_all
from playmart.schema import PLAY_PAGE


def count_subscribers_by_level(events: DataFrame) -> DataFrame:
    """Compute monthly subscriber counts and shares by each user's latest level in the month."""
    monthly_total = F.sum("subscribers").over(Window.partitionBy("month_start"))
    return (
        where_not_null(events, "user_id", "ts", "level")
        .groupBy(month_start(utc_date("ts")).alias("month_start"), "user_id", "level")
        .agg(F.max("ts").alias("ts"))
        .groupBy("month_start", "user_id")
        .agg(F.max(struct("ts", "level"))["level"].alias("level"))
        .groupBy("month_start", "level")
        .agg(count("*").alias("subscribers"))
        .withColumn("share", col("subscribers") / monthly_total)
    )


def count_rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and exact active users in each trailing window, per date with activity.

    Each active day is forward-filled until the user's next one. A user therefore appears at most
    once per date, so no distinct count is needed.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    fill_days = least(
        datediff(lead("day").over(user_window), "day"), lit(max(window_days))
    )
    days_since_active = col("age")
    return (
        where_not_null(events, "user_id", "ts")
        .select("user_id", utc_date("ts").alias("day"))
        .distinct()
        .select(
            "day",
            fill_days.alias("reach"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("day", days_since_active).alias("activity_date"))
        .agg(
            *(
                count_if(days_since_active < days).alias(f"active_{days}d")
                for days in window_days
            ),
            count_if(col("is_first") & (days_since_active == 0)).alias("new_users"),
            F.min(days_since_active).alias("least_age"),
        )
        .filter(col("least_age") == 0)
        .drop("least_age")
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that was active, by weeks since sign-up."""
    user_window = Window.partitionBy("user_id")
    cohort_week = week_start(utc_date(F.min("registration").over(user_window)))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_users = F.sum("members").over(Window.partitionBy("cohort_week"))
    return (
        where_not_null(events, "user_id")
        .groupBy("user_id", week_start(utc_date("ts")).alias("week"))
        .agg(F.min("registration").alias("registration"))
        .select(
            "week",
            cohort_week.alias("cohort_week"),
            (row_number().over(user_window.orderBy("week")) == 1).alias(
                "counts_as_member"
            ),
        )
        .filter(isnotnull("cohort_week"))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(
            count("*").alias("active_users"),
            count_if("counts_as_member").alias("members"),
        )
        .select(
            "cohort_week",
            "weeks_since",
            "active_users",
            cohort_users.alias("cohort_users"),
        )
        .filter(col("weeks_since") >= 0)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def compute_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users at each funnel step (free play, offer, upgrade) by week of first free play."""
    user_events = where_not_null(events, "user_id", "ts")

    def build_next_step(previous_step: DataFrame, page: str) -> DataFrame:
        visits = user_events.filter(col("page") == page).select("user_id", "ts")
        return (
            spread_join(visits, previous_step, ["user_id"])
            .filter(col("ts") > col("reached_ts"))
            .groupBy("user_id", "first_ts")
            .agg(F.min("ts").alias("reached_ts"))
        )

    free_listeners = (
        user_events.filter((col("page") == PLAY_PAGE) & (col("level") == "free"))
        .groupBy("user_id")
        .agg(F.min("ts").alias("first_ts"), F.min("ts").alias("reached_ts"))
    )
    offer_viewers = build_next_step(free_listeners, "UpgradeOffer")
    steps = enumerate(
        (free_listeners, offer_viewers, build_next_step(offer_viewers, "UpgradeDone")),
        start=1,
    )
    step = col("step")
    elapsed_hours = (col("reached_ts") - col("first_ts")) / HOUR_MS
    return (
        union_all(
            users.withColumn("step", lit(step_number)) for step_number, users in steps
        )
        .groupBy(week_start(utc_date("first_ts")).alias("week_start"))
        .agg(
            count_if(step == 1).alias("free_listeners"),
            count_if(step == 2).alias("saw_offer"),
            count_if(step == 3).alias("upgraded"),
            avg(when(step == 3, elapsed_hours)).alias("mean_hours"),
        )
    )
