"""Learned delivery models trained with Spark ML on features known when an
order is placed (see :mod:`storepulse.operators.features`).

Delivery time behaves additively — a store's own pace, traffic, rain and
store load add minutes — so a linear model on one-hot store and traffic and
the load above 15 orders fits it; the breach probability uses the same
features and the promise length in a logistic model.  Both train in a few
distributed passes and score with plain column arithmetic.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import minutes_between
from storepulse.operators.features import order_conditions, order_features
from storepulse.operators.sla import store_hour_load
from storepulse.session import computed_once

DEFAULT_CUTOFF = "2026-06-17"

_NUMERIC = ["rain", "load_over_15", "weekday", "basket_lines", "basket_units", "promise_minutes"]


def _pipeline(estimator, extra: list[str]) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="store_key", outputCol="store_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["store_ix", "traffic_index", "hour"],
                      outputCols=["store_oh", "traffic_oh", "hour_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=["store_oh", "traffic_oh", "hour_oh", *extra], outputCol="features"),
        estimator,
    ])


def _split(features: DataFrame, cutoff: str | dt.date) -> tuple[DataFrame, DataFrame]:
    at = F.lit(str(cutoff)).cast("date").cast("timestamp_ntz")
    # Every step of a fit reads the rows again.
    labelled = computed_once(features.where(F.col("actual_delivery_time").isNotNull())
                             .withColumn("store_key", F.col("store_id").cast("string")))
    return labelled.where(F.col("order_time") < at), labelled.where(F.col("order_time") >= at)


def fit_delivery_delay_model(orders: DataFrame, stores: DataFrame, flags: DataFrame,
                             items: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Train on delivered orders placed before ``cutoff`` and predict the
    delivery minutes of those placed on or after it."""
    feats = order_features(orders, stores, flags, items).withColumn(
        "y", minutes_between("order_time", "actual_delivery_time"))
    train, test = _split(feats, cutoff)
    model = _pipeline(LinearRegression(featuresCol="features", labelCol="y", regParam=1e-4),
                      _NUMERIC).fit(train)
    return model.transform(test).select(
        "order_id", F.col("y").alias("actual_minutes"), F.col("prediction").alias("predicted_minutes"))


def breach_risk_model(orders: DataFrame, stores: DataFrame, flags: DataFrame, items: DataFrame,
                      cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Train on delivered orders placed before ``cutoff`` and give the
    probability that each later order breaks its promise."""
    feats = order_features(orders, stores, flags, items).withColumn(
        "label", (F.col("actual_delivery_time") > F.col("promised_delivery_time")).cast("double"))
    train, test = _split(feats, cutoff)
    model = _pipeline(LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4),
                      _NUMERIC).fit(train)
    return model.transform(test).select(
        "order_id", (F.col("label") > 0).alias("breached"),
        F.get(vector_to_array("probability"), 1).alias("breach_probability"))


# Terms of the additive delivery-time model whose store effects are estimated.
_EFFECT_TERMS = ["is_medium", "is_high", "is_rain", "load_over_15"]


def _within_store_fit(rows: DataFrame, x: list[str]) -> tuple[DataFrame, list[float]]:
    """Least squares of ``y`` on the terms ``x`` and one level per store: (store_id, n, level) and the
    coefficients.  The store levels are absorbed by centring within stores, so the normal equations have as
    many unknowns as ``x`` has terms."""
    sums = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy")]
    sums += [F.sum(c).alias(f"s_{c}") for c in x]
    sums += [F.sum(F.col(c) * F.col("y")).alias(f"sy_{c}") for c in x]
    sums += [F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for i, a in enumerate(x) for b in x[i:]]
    per_store = computed_once(rows.groupBy("store_id").agg(*sums))
    # Within-store cross products: Σ x xᵀ − n x̄ x̄ᵀ and Σ x y − n x̄ ȳ, summed over stores.
    centred = [F.sum(F.col(f"s_{a}_{b}") - F.col(f"s_{a}") * F.col(f"s_{b}") / F.col("n")).alias(f"c_{a}_{b}")
               for i, a in enumerate(x) for b in x[i:]]
    centred += [F.sum(F.col(f"sy_{c}") - F.col(f"s_{c}") * F.col("sy") / F.col("n")).alias(f"cy_{c}")
                for c in x]
    totals = per_store.agg(*centred).first()
    k = len(x)
    xtx = np.zeros((k, k))
    for i, a in enumerate(x):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = totals[f"c_{a}_{x[j]}"] or 0.0
    xty = np.array([totals[f"cy_{c}"] or 0.0 for c in x])
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0] if k else np.zeros(0)
    alpha = F.col("sy") / F.col("n")
    for coef, c in zip(beta, x):
        alpha = alpha - F.lit(float(coef)) * F.col(f"s_{c}") / F.col("n")
    return per_store.select("store_id", "n", alpha.alias("level")), [float(b) for b in beta]


def estimate_store_effects(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """Each store's own delay in minutes, net of traffic, rain and load.

    Fits y = a + s[store] + t[traffic] + r·rain + b·max(0, L − 15) by least
    squares with t[low] = 0 and the row-weighted mean of s equal to 0.  The
    store terms are absorbed by centring every variable within its store
    (the fixed-effects transform), so the normal equations have only four
    unknowns whatever the number of stores: per-store sums are aggregated in
    one distributed pass, the 4×4 system is solved exactly, and the store
    effects follow from the store means.
    """
    matched = (orders.where(F.col("store_id").isNotNull() & F.col("actual_delivery_time").isNotNull())
               .select("store_id", "order_time", "actual_delivery_time",
                       F.to_date("order_time").alias("order_date"),
                       F.hour("order_time").alias("order_hour"))
               .join(stores.select("store_id", "zone"), "store_id", "inner")
               .join(flags.select("zone", F.col("date").alias("order_date"),
                                  F.col("hour").alias("order_hour"), "traffic_level", "weather"),
                     ["zone", "order_date", "order_hour"], "inner")
               .where(F.col("traffic_level").isin("low", "medium", "high") & F.col("weather").isNotNull()))
    load = store_hour_load(orders.where(F.col("store_id").isNotNull()))
    rows = matched.join(load, ["store_id", "order_date", "order_hour"], "left").select(
        "store_id",
        minutes_between("order_time", "actual_delivery_time").alias("y"),
        (F.col("traffic_level") == "medium").cast("double").alias("is_medium"),
        (F.col("traffic_level") == "high").cast("double").alias("is_high"),
        (F.col("weather") == "Rain").cast("double").alias("is_rain"),
        F.greatest(F.col("concurrent_orders") - 15, F.lit(0)).cast("double").alias("load_over_15"),
    )
    per_store, _ = _within_store_fit(rows, _EFFECT_TERMS)
    with_alpha = per_store.select("store_id", F.col("n").alias("rows"), F.col("level").alias("_alpha"))
    weighted = with_alpha.agg((F.sum(F.col("_alpha") * F.col("rows")) / F.sum("rows")).alias("a")).first()["a"]
    return with_alpha.select("store_id", "rows",
                             (F.col("_alpha") - F.lit(float(weighted or 0.0))).alias("effect_minutes"))


# Days before the test period whose orders set the margin of a quote instead of the fit.
_MARGIN_DAYS = 7
_QUOTE_TERMS = ["is_medium", "is_high", "is_unknown", "is_rain", "load", "load_over_15"]


def quote_delivery_promises(orders: DataFrame, stores: DataFrame, flags: DataFrame,
                            cutoff: str | dt.date = DEFAULT_CUTOFF, kept: float = 0.9) -> DataFrame:
    """The shortest promise, in whole minutes, that a share ``kept`` of orders keep, for those placed from ``cutoff`` on.

    Earlier orders are split by time. The older ones give the expected minutes from store, traffic, rain and
    load. How far the orders of the last week before ``cutoff`` exceed that gives the margin: per store, the
    quantile of what is left over, drawn towards that of all stores where a store has few orders.  So the margin rests on
    orders that the fit has not seen.  The fewer they are, the higher the quantile, by one standard error.
    """
    at = F.lit(str(cutoff)).cast("date").cast("timestamp_ntz")
    rows = (order_conditions(orders, stores, flags).where(F.col("actual_delivery_time").isNotNull())
            .select("order_id", "store_id", "order_time", minutes_between("order_time", "actual_delivery_time").alias("y"),
                    *[(F.col("traffic_index") == i).cast("double").alias(c) for i, c in ((1, "is_medium"), (2, "is_high"), (3, "is_unknown"))],
                    F.col("rain").cast("double").alias("is_rain"), F.col("concurrent_orders").cast("double").alias("load"),
                    F.greatest(F.col("concurrent_orders") - 15, F.lit(0)).cast("double").alias("load_over_15")))
    rows = computed_once(rows)
    early = F.col("order_time") < at - F.make_dt_interval(days=F.lit(_MARGIN_DAYS))
    levels, beta = _within_store_fit(rows.where(early), _QUOTE_TERMS)
    usual = levels.agg(F.sum(F.col("level") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    expected = F.coalesce("level", F.lit(usual))
    for coefficient, term in zip(beta, _QUOTE_TERMS):
        expected = expected + F.lit(coefficient) * F.col(term)
    scored = rows.where(~early).join(levels.select("store_id", "level"), "store_id", "left").withColumn("expected", expected)
    over = scored.where(F.col("order_time") < at).withColumn("over", F.col("y") - F.col("expected"))
    n = over.count()
    quantile = F.percentile_approx("over", F.lit(min(1.0, kept + math.sqrt(kept * (1 - kept) / max(n, 1)))), F.lit(10_000))
    general = over.agg(quantile).first()[0] or 0.0
    margins = over.groupBy("store_id").agg(((quantile * F.count("*") + general * 100) / (F.count("*") + 100)).alias("margin"))
    promise = F.greatest(F.ceil(F.col("expected") + F.coalesce("margin", F.lit(general))), F.lit(1)).cast("int")
    return scored.where(F.col("order_time") >= at).join(margins, "store_id", "left").select(
        "order_id", F.col("y").alias("actual_minutes"), promise.alias("promise_minutes"))


def expected_breach_agreement(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """How well the fixed delay terms plus each store's fitted effect explain
    which orders break their promise, per store.

    Store effects come from :func:`estimate_store_effects`; expected breaches
    from :func:`storepulse.operators.enrich.expected_delivery` with those
    effects.  Rows are the rows of that expectation (an order row per
    matching condition row) that have an expectation and whose order
    (id, store, order and promise time) has a delivered row; each is
    compared with that delivery, the last one where several are recorded.  Per store: rows, expected and actual
    breaches, rows where both agree, and the agreement share.
    """
    from storepulse.operators.enrich import expected_delivery

    effects = estimate_store_effects(orders, stores, flags).select(
        "store_id", F.col("effect_minutes").alias("effect"))
    expected = expected_delivery(orders, stores, flags, effects).where(
        F.col("expected_breach").isNotNull())
    keys = ["order_id", "store_id", "order_time", "promised_delivery_time"]
    actual = (orders.where(F.col("actual_delivery_time").isNotNull()).groupBy(*keys)
              .agg(F.max("actual_delivery_time").alias("actual_delivery_time")))
    scored = expected.join(actual, keys, "inner").withColumn(
        "_late", F.col("actual_delivery_time") > F.col("promised_delivery_time"))
    return scored.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("expected_breach")).alias("expected_breaches"),
        F.count_if(F.col("_late")).alias("actual_breaches"),
        F.count_if(F.col("expected_breach") == F.col("_late")).alias("agreeing_rows"),
    ).withColumn("agreement_share", F.col("agreeing_rows").cast("double") / F.col("rows"))
