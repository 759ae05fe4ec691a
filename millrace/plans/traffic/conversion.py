"""Model the probability that an add-to-cart event converts to a purchase."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import HOUR
from millrace.operators.holdout import is_training_row
from millrace.operators.joins import join_on_keys
from millrace.operators.measures import count_so_far, first_after
from millrace.operators.timeline import Timeline
from millrace.plans.traffic.views import BUY, CART, FAVOURITE, VIEW
from millrace.scratch import materialize, output_folder
from millrace.sinks.files import write_table
from millrace.sources.logs import EVENT_TIME_ORDER, USER_BEHAVIOR, read_log

# Running event counts per user and item, up to and including the cart event.
_HISTORY_FEATURES = {
    "views": VIEW,
    "favourites": FAVOURITE,
    "carts": CART,
    "purchases": BUY,
}
_FEATURES = (*_HISTORY_FEATURES, "category_odds")
# Additive smoothing: pseudocount added to each category's converted and unconverted carts.
_PRIOR_CARTS = 3.0
_SCORE_BINS = 1_000


def cart_conversion_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    within: int = HOUR,
) -> DataFrame:
    """Train on the earliest 80% of cart events and predict the purchase probability of the rest.

    The model is a logistic regression on the user's history with the item and the category's
    conversion odds in the training set. The `quality` table reports the AUC on the holdout set.
    """
    output = output_folder(spark, output_dir)
    events = read_log(spark, input_dir, USER_BEHAVIOR).filter(
        all_not_null("user_id", "item_id", "ts")
    )
    carts = materialize(_build_labelled_carts(events, within))
    is_training = is_training_row(carts, EVENT_TIME_ORDER)
    features = _with_category_odds(carts, is_training)

    score = _fit_purchase_model(features.filter(is_training))
    scored = features.filter(~is_training).select("seq", "bought", score.alias("score"))
    scored = write_table(scored, output / "scores")
    write_table(compute_auc(scored), output / "quality")
    return scored


def compute_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a converted cart scores above an unconverted one.

    Scores are bucketed into a fixed number of bins, and ties count as 0.5.
    """
    bins = scored.groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("bin")).agg(
        F.count_if("bought").alias("bought"),
        F.count_if(~F.col("bought")).alias("unbought"),
    )

    def accumulate_bin(acc: Column, score_bin: Column) -> Column:
        concordant_pairs = score_bin["bought"] * (
            acc["unbought"] + score_bin["unbought"] / 2
        )
        totals = [
            (acc[name] + score_bin[name]).alias(name) for name in ("bought", "unbought")
        ]
        return F.struct(*totals, (acc["wins"] + concordant_pairs).alias("wins"))

    sorted_bins = F.sort_array(F.collect_list(F.struct(*bins.columns)))
    initial = F.expr("struct(0L AS bought, 0L AS unbought, 0D AS wins)")
    totals = bins.agg(
        F.aggregate(sorted_bins, initial, accumulate_bin).alias("all")
    ).select("all.*")
    total_pairs = F.col("bought").cast("double") * F.col("unbought")
    return totals.select(
        "bought", "unbought", F.try_divide("wins", total_pairs).alias("auc")
    )


def _build_labelled_carts(events: DataFrame, within: int) -> DataFrame:
    behavior = F.col("behavior")
    history = {
        name: count_so_far(behavior == kind) for name, kind in _HISTORY_FEATURES.items()
    }
    next_purchase_ts = first_after(F.when(behavior == BUY, F.col("ts")))
    timeline = Timeline.of(events, ["user_id", "item_id"], EVENT_TIME_ORDER)
    carts = timeline.scan(bought_at=next_purchase_ts, **history).rows.filter(
        behavior == CART
    )
    return carts.select(
        *EVENT_TIME_ORDER,
        "category_id",
        (F.col("bought_at") - F.col("ts") < within).eqNullSafe(True).alias("bought"),
        *[F.log1p(name).alias(name) for name in _HISTORY_FEATURES],
    )


def _with_category_odds(carts: DataFrame, is_training: Column) -> DataFrame:
    """Target-encode the category as its leave-one-out log odds of purchase in the training set."""
    outcomes = {
        "hits": is_training & F.col("bought"),
        "misses": is_training & ~F.col("bought"),
    }
    category_counts = carts.groupBy("category_id").agg(
        *[F.count_if(cond).alias(name) for name, cond in outcomes.items()]
    )
    positives, negatives = (
        F.col(name) - cond.cast("int") + _PRIOR_CARTS for name, cond in outcomes.items()
    )
    joined = join_on_keys(carts, category_counts, ["category_id"], "inner")
    return joined.withColumn("category_odds", F.log(positives / negatives))


def _fit_purchase_model(train_df: DataFrame) -> Column:
    """Fit the model and return the purchase probability as an expression over the features."""
    labelled = train_df.withColumn("label", F.col("bought").cast("double"))
    (conversion_rate,) = labelled.agg(F.avg("label")).first()
    if conversion_rate in (None, 0.0, 1.0):
        return F.lit(0.5 if conversion_rate is None else conversion_rate)
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(vectors)
    weights = zip(_FEATURES, model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(F.col(name) * weight for name, weight in weights)
    return 1 / (1 + F.exp(-log_odds))
