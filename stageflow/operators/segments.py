"""Findings per segment value with spellings merged, and what drives conversion."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.rounding import pct, round_ratio
from stageflow.functions.text import segment_key
from stageflow.operators.stats import wilson_bounds
from stageflow.sources.sinks import stored
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

#: How many combinations of segments one task takes in a step of a fit.
ROWS_PER_TASK = 100_000


def funnel_by_first_touch(st: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions per stage and step rates for every first-touch segment value.

    Each session counts under one value of a dimension, so the counts of a dimension add up
    to the headline figures, unlike reports over events whose segments change in a session."""
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("segment")) for c in spec.segments])
    long = st.select(F.inline(pairs), *[f"reached_{s.key}" for s in spec.stages])
    counts = long.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(F.col(f"reached_{s.key}") == 1).alias(s.label) for s in spec.stages])
    steps = [pct(F.col(b.label), F.col(a.label)).alias(f"{a.key}_to_{b.key}_pct") for a, b in zip(spec.stages, spec.stages[1:])]
    return counts.select("*", *steps, pct(F.col(spec.last.label), F.col(spec.first.label)).alias("overall_conversion_pct"))


def clean_segment_findings(st: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Conversion per segment with spellings merged (case, outer white space; blank is NULL),
    its gap to the best segment of the dimension and the purchases that closing it would add.

    The best segment is the one with the highest lower confidence bound, so a value seen in
    a few lucky sessions doesn't set the bar. Rates are compared as exact fractions."""
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in spec.segments])
    values = st.select(F.inline(pairs), f"reached_{spec.last.key}", "revenue").groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col(f"reached_{spec.last.key}") == 1).alias("purchases"), F.sum("revenue").alias("revenue"))
    merged = values.groupBy("dimension", segment_key(F.col("value")).alias("segment")).agg(
        F.count("value").alias("spellings"), F.sum("sessions").alias("sessions"), F.sum("purchases").alias("purchases"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    low, _ = wilson_bounds(F.col("sessions"), F.col("purchases"))
    ranked = Window.partitionBy("dimension").orderBy(F.col("segment").isNull(), low.desc(), "segment")
    best = F.first(F.when(F.col("segment").isNotNull(), F.struct("sessions", "purchases"))).over(ranked)
    rows = merged.withColumn("best", best)
    n, x, top_n, top_x = (F.col(c).cast("decimal(18,0)") for c in ("sessions", "purchases", "best.sessions", "best.purchases"))
    ahead = top_x * n - x * top_n
    return rows.select(
        "dimension", "segment", "spellings", "sessions", "purchases", "revenue",
        pct(F.col("purchases"), F.col("sessions")).alias("conversion_pct"),
        round_ratio(ahead * 100, top_n * n).cast("double").alias("gap_points"),
        F.when(ahead > 0, round_ratio(ahead, top_n)).when(ahead <= 0, F.lit(0)).cast("double").alias("extra_purchases"))


def conversion_drivers(st: DataFrame, penalty: float = 0.0005, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """How much each segment multiplies the odds of a purchase when the session's other
    segments stay equal.

    A logistic model with an intercept and one coefficient for each segment value (spellings
    merged, NULL is a value) minimises the mean negative log-likelihood over all sessions
    plus ``penalty`` times the sum of squared coefficients. ``odds_ratio`` is NULL when every
    session converts or none does.

    Sessions with the same segments count as one weighted row, so fitting costs as much as
    there are combinations. These rows are brought together first, since every step of the
    fit starts a task for each of their partitions. Values are indexed on the driver, as the
    model has one coefficient for each."""
    dims = list(spec.segments)
    keys = [F.coalesce(F.concat(F.lit("="), segment_key(F.col(c))), F.lit("no value")).alias(c) for c in dims]
    counts = st.groupBy(*keys, F.col(f"reached_{spec.last.key}").cast("double").alias("label")).agg(F.count(F.lit(1)).alias("weight"))
    groups = stored(counts, "driver-counts")
    sessions = reduce(DataFrame.union, [groups.groupBy(F.lit(c).alias("dimension"), F.col(c).alias("value")).agg(F.sum("weight").alias("sessions")) for c in dims])
    segment = F.when(F.col("value").startswith("="), F.substr("value", F.lit(2))).alias("segment")
    if groups.select("label").distinct().count() < 2:
        return sessions.select("dimension", segment, "sessions", F.lit(None).cast("double").alias("odds_ratio"))

    together = groups.coalesce(1 + groups.count() // ROWS_PER_TASK)
    indexer = StringIndexer(inputCols=dims, outputCols=[f"{c}_index" for c in dims], stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f"{c}_vector" for c in dims], dropLast=False)
    assembler = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-12)
    fitted = Pipeline(stages=[indexer, encoder, assembler, model]).fit(together)
    names = [(c, value) for c, values in zip(dims, fitted.stages[0].labelsArray) for value in values]
    rows = [(c, value, float(w)) for (c, value), w in zip(names, fitted.stages[-1].coefficients)]
    ratios = st.sparkSession.createDataFrame(rows, "dimension string, value string, coefficient double")
    return sessions.join(ratios, ["dimension", "value"]).select("dimension", segment, "sessions", F.exp("coefficient").alias("odds_ratio"))
