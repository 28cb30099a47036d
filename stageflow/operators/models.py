"""Learned scores over sessions: purchase propensity at the first event and checkout
abandonment risk at the first checkout.

Both train Spark ML logistic regressions on a few numeric features. A categorical input
enters as the logit of its smoothed training rate, encoded out of fold for training rows
(a grouped aggregate joined back on the key, so no vocabulary is collected to the
driver). Sessions that start before a cut-off date train the model; later ones are
scored. The signal in the first touch is weak, and richer inputs (hour, weekday, region,
channel, visitor history) overfitted on small data, so the first-event model keeps only
the device and category pair.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.stages import is_stage
from stageflow.sources.sinks import stored
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

SCORING_START = dt.date(2026, 2, 23)


def _first_event_features(st: DataFrame) -> DataFrame:
    """Inputs known at a session's first event: the first-touch device and category pair."""
    return st.select(
        "*",
        F.concat_ws("|", F.coalesce(F.col("device"), F.lit("")), F.coalesce(F.col("product_category"), F.lit(""))).alias(
            "device_category"
        ),
    )


_CATEGORICAL = ["device_category"]

# Pseudo-count of the prior in the smoothed per-key rates, and the number of folds used
# to encode training rows with rates from the other folds only.
SMOOTHING = 5.0
FOLDS = 5

# Penalty on the coefficients of numeric inputs. They only correct the rates of the keys,
# so inputs without a clear signal leave the scores at those rates.
NUMERIC_PENALTY = 0.1


def _logit(p):
    clipped = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(clipped / (1 - clipped))


def _rate_features(filled: DataFrame, is_train, keys: list[str]) -> DataFrame:
    """Replace each categorical key by the logit of its smoothed training rate minus the
    logit of the overall training rate (0 for keys unseen in training).

    Training rows are encoded with rates from the other folds only, so the model cannot
    learn from a row's own label through its key. Each rate is a grouped aggregate per
    (key, fold) with window totals over those aggregated rows, joined back on the key.
    """
    fold = F.pmod(F.xxhash64("session_id"), F.lit(FOLDS)).cast("int")
    rows = filled.select("*", F.when(is_train, fold).alias("_fold"))
    out = rows
    for k in keys:
        per_fold = rows.filter(F.col("_fold").isNotNull()).groupBy(k, "_fold").agg(
            F.sum("label").alias("_x"), F.count(F.lit(1)).alias("_n")
        )
        per_key = Window.partitionBy(k)
        everything = Window.partitionBy()
        stats = per_fold.select(
            k, "_fold", "_x", "_n",
            F.sum("_x").over(per_key).alias("_kx"), F.sum("_n").over(per_key).alias("_kn"),
            (F.sum("_x").over(everything) / F.sum("_n").over(everything)).alias("_prior"),
        )

        def smoothed(x, n):
            return _logit((x + SMOOTHING * F.col("_prior")) / (n + SMOOTHING)) - _logit(F.col("_prior"))

        in_fold = stats.select(k, "_fold", smoothed(F.col("_kx") - F.col("_x"), F.col("_kn") - F.col("_n")).alias("_oof"))
        whole = stats.groupBy(k).agg(F.first("_kx").alias("_kx"), F.first("_kn").alias("_kn"), F.first("_prior").alias("_prior"))
        whole = whole.select(k, smoothed(F.col("_kx"), F.col("_kn")).alias("_all"))
        out = out.join(in_fold, [k, "_fold"], "left").join(whole, k, "left")
        out = out.withColumn(
            f"rate_{k}", F.coalesce(F.when(F.col("_fold").isNotNull(), F.col("_oof")).otherwise(F.col("_all")), F.lit(0.0))
        ).drop("_oof", "_all")
    return out


def _fit_and_score(features: DataFrame, label: str, categorical: list[str], numeric: list[str],
                   scoring_start: dt.date, out_col: str) -> DataFrame:
    filled = features.select(
        "session_id",
        "session_date",
        F.col(label).cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(c) for c in categorical],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
    )
    is_train = F.col("session_date") < F.lit(scoring_start)
    encoded = stored(_rate_features(stored(filled, "score-inputs"), is_train, categorical), "score-features")
    rates = [f"rate_{k}" for k in categorical]
    if numeric:
        encoded = encoded.withColumn("known", reduce(Column.__add__, map(F.col, rates)))
        model = GeneralizedLinearRegression(family="binomial", offsetCol="known", regParam=NUMERIC_PENALTY, predictionCol=out_col)
    else:
        model = LogisticRegression(regParam=0.001, maxIter=100)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=numeric or rates, outputCol="features"), model])
    scored = pipeline.fit(encoded.filter(is_train)).transform(encoded.filter(~is_train & F.col("session_date").isNotNull()))
    return scored.select("session_id", (F.col(out_col) if numeric else vector_to_array("probability")[1]).alias(out_col))


def conversion_propensity(st: DataFrame, scoring_start: dt.date = SCORING_START,
                          spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Chance that a session ends in a purchase from what is known at its first event,
    scored from the first-touch device and category pair."""
    features = _first_event_features(st)
    return _fit_and_score(features, f"reached_{spec.last.key}", _CATEGORICAL, [], scoring_start,
                          "purchase_probability")


def checkout_features(st: DataFrame, ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per checkout session, what its events show up to and including the first checkout:
    events and stage events before it, minutes from start to it, and the checkout amount.

    Events at the instant of the checkout may follow it, so only the checkout itself counts
    there; events without a time may be later ones and never count. The first checkout time is aggregated per session and joined back to the session's
    events on the session key (adaptive execution splits a skewed session's partition).
    """
    checkout = spec.stages[-2]
    t = F.col(spec.time)
    first = ev.filter(F.col(spec.session).isNotNull()).groupBy(spec.session).agg(
        F.min(F.when(is_stage(spec, checkout), t)).alias("_first_checkout")
    ).filter(F.col("_first_checkout").isNotNull())
    is_first = is_stage(spec, checkout) & (t == F.col("_first_checkout"))
    upto = ev.join(first, spec.session).filter((t < F.col("_first_checkout")) | is_first)
    per_session = upto.groupBy(spec.session).agg(
        F.count(F.lit(1)).alias("events_to_checkout"),
        F.count_if(is_stage(spec, spec.stages[1])).alias("carts_to_checkout"),
        F.count_if(is_stage(spec, spec.first)).alias("browses_to_checkout"),
        F.countDistinct("product_category").alias("categories_to_checkout"),
        F.max(F.when(is_stage(spec, checkout), F.col(spec.revenue))).cast("double").alias("checkout_amount"),
        F.min(t).alias("_start"),
        F.min("_first_checkout").alias("_first_checkout"),
    )
    secs = F.unix_timestamp("_first_checkout") - F.unix_timestamp("_start")
    return per_session.select(
        F.col(spec.session).alias("session_id"),
        F.log1p("events_to_checkout").alias("log_events_to_checkout"),
        F.log1p("carts_to_checkout").alias("log_carts_to_checkout"),
        F.log1p("browses_to_checkout").alias("log_browses_to_checkout"),
        F.col("categories_to_checkout").cast("double").alias("categories_to_checkout"),
        F.log1p(F.coalesce(secs / 60.0, F.lit(0.0))).alias("log_minutes_to_checkout"),
        (F.coalesce(F.col("checkout_amount"), F.lit(0.0)) > 0).cast("double").alias("paid_shipping"),
    )


def checkout_abandonment_risk(st: DataFrame, ev: DataFrame, scoring_start: dt.date = SCORING_START,
                              spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Chance that a session reaching checkout leaves without buying, from its first-touch
    device and category pair and its events up to the first checkout."""
    checkouts = st.filter(F.col(f"reached_{spec.stages[-2].key}") == 1)
    features = _first_event_features(checkouts).join(checkout_features(checkouts, ev, spec), "session_id", "left")
    features = features.withColumn("_abandoned", (F.col(f"reached_{spec.last.key}") == 0).cast("int"))
    numeric = [
        "log_events_to_checkout", "log_carts_to_checkout", "log_browses_to_checkout",
        "categories_to_checkout", "log_minutes_to_checkout", "paid_shipping",
    ]
    return _fit_and_score(features, "_abandoned", _CATEGORICAL, numeric, scoring_start, "abandon_probability")
