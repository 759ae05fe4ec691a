"""Per-user anomaly scores for click fraud detection.

The baseline is each feature's empirical distribution over all users. A value's surprisal is -log10
of the fraction of users with that value or higher, and a user's score is the sum over all features,
as in Li et al., "ECOD: Unsupervised outlier detection using empirical cumulative distribution
functions" (2022). Unlike means, ranks are robust to the outliers that bots produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.epochs import HOUR, MINUTE, floor_to
from millrace.plans.marketing.click_cap import DAILY_CAP, attributed_clicks
from millrace.scratch import materialize
from millrace.sources.logs import AD_CLICKS, read_log

# These measure repetition and click rate. Total clicks would flag legitimate heavy users.
CLICK_FEATURES = (
    "clicks_per_ad_day",
    "peak_daily_ad_clicks",
    "peak_hour_clicks",
    "peak_minute_clicks",
)


def compute_click_features(clicks: DataFrame) -> DataFrame:
    """Return one row per user with total `clicks` and the integer-valued `CLICK_FEATURES`."""
    periods = {"hour": floor_to("ts", HOUR), "minute": floor_to("ts", MINUTE)}
    grouping_sets = [
        ("user_id", "ad_id", "day_start"),
        ("user_id", "hour"),
        ("user_id", "minute"),
    ]
    ad_day_count, hour_count, minute_count = (
        F.when(F.isnotnull(key), F.col("count")) for key in ("ad_id", *periods)
    )
    return (
        clicks.withColumns(periods)
        .groupingSets(grouping_sets, "user_id", "ad_id", "day_start", *periods)
        .count()
        .groupBy("user_id")
        .agg(
            F.sum(ad_day_count).alias("clicks"),
            F.floor(F.avg(ad_day_count)).alias("clicks_per_ad_day"),
            F.max(ad_day_count).alias("peak_daily_ad_clicks"),
            F.max(hour_count).alias("peak_hour_clicks"),
            F.max(minute_count).alias("peak_minute_clicks"),
        )
    )


def fit_surprisal_scores(features: DataFrame) -> DataFrame:
    """Compute the surprisal of each distinct feature value as (`habit`, `value`, `surprise`) rows.

    A feature's values sum to at most the total click count n, so it has fewer than sqrt(2n)
    distinct values, few enough to sort in a single task.
    """
    tail_window = Window.partitionBy("habit").orderBy(F.desc("value"))
    user_count, tail_count = (
        F.sum("count").over(w) for w in (Window.partitionBy("habit"), tail_window)
    )
    values = features.unpivot([], list(CLICK_FEATURES), "habit", "value")
    frequencies = values.groupBy("habit", "value").count()
    return frequencies.select(
        "habit", "value", F.log10(user_count / tail_count).alias("surprise")
    )


def click_fraud_scores(
    spark: SparkSession, input_dir: str, *, threshold: float = 8.0, cap: int = DAILY_CAP
) -> DataFrame:
    """Compute each user's anomaly score and top contributing feature (`main_habit`).

    `suspicious` flags scores at or above `threshold`; a user at the 99th percentile of every
    feature scores 8. Suspicious users who are also `under_cap` go undetected by the daily cap.
    """
    features = materialize(
        compute_click_features(attributed_clicks(read_log(spark, input_dir, AD_CLICKS)))
    )
    surprisals = materialize(fit_surprisal_scores(features))
    surprisal_cols = {feature: f"{feature}_surprise" for feature in CLICK_FEATURES}
    scored = features
    for feature, surprisal_col in surprisal_cols.items():
        lookup = (
            surprisals.filter(F.col("habit") == feature)
            .drop("habit")
            .toDF(feature, surprisal_col)
        )
        scored = scored.join(lookup, feature)

    score = F.round(sum(map(F.col, surprisal_cols.values())), 6)
    contributions = [
        F.struct(F.col(c).alias("by"), F.lit(f).alias("habit"))
        for f, c in surprisal_cols.items()
    ]
    return scored.select(
        *features.columns,
        score.alias("score"),
        F.greatest(*contributions)["habit"].alias("main_habit"),
        (score >= threshold).alias("suspicious"),
        (F.col("peak_daily_ad_clicks") <= cap).alias("under_cap"),
    )
