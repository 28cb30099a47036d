"""What sessions do after each event, funnels over any stage lists, and cross-selling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.rounding import pct
from stageflow.functions.stages import is_stage, presence_flag
from stageflow.functions.times import hour_number
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

START, EXIT = "(start)", "(exit)"

#: Stage lists beside the shop funnel: with search before it, without a cart, and after the sale.
STAGE_LISTS = {
    "search": ("Search", "Browse", "Add to Cart", "Checkout", "Purchase"),
    "express": ("Browse", "Checkout", "Purchase"),
    "refund": ("Purchase", "Refund"),
}


def session_event_flow(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Steps from each event of a session to its next one, counted per pair of event names,
    with ``(start)`` before the first event and ``(exit)`` after the last.

    Events are ordered by time and then name (NULL first); those with the same time and name
    count once. Sessions are cut at full hours: steps within an hour come from a window over
    that hour's events, steps between hours from the first and last event of each. So a
    session with very many events is spread over as many tasks as it has hours."""
    t = F.col(spec.time)
    events = ev.where(F.col(spec.session).isNotNull() & t.isNotNull()).select(
        F.col(spec.session).alias("session"), hour_number(t).alias("hour"), t.alias("t"), F.col(spec.event).alias("name")).distinct()
    within = Window.partitionBy("session", "hour").orderBy("t", F.col("name").asc_nulls_first())
    inner = events.select("session", F.struct("name").alias("now"), F.lead(F.struct("name")).over(within).alias("next")).where("next is not null")

    event = F.struct("t", "name")
    hours = events.groupBy("session", "hour").agg(F.min(event).alias("first"), F.max(event).alias("last"))
    along = Window.partitionBy("session").orderBy("hour")
    ends = hours.select("session", "first", "last", F.lag("first").over(along).isNull().alias("opens"), F.lead("first").over(along).alias("following"))

    def step(a: Column, b: Column) -> Column:
        return F.struct(a.alias("from_event"), b.alias("to_event"))

    onward = step(F.col("last.name"), F.when(F.col("following").isNull(), EXIT).otherwise(F.col("following.name")))
    outer = ends.select("session", F.inline(F.when(F.col("opens"), F.array(step(F.lit(START), F.col("first.name")), onward)).otherwise(F.array(onward))))
    steps = inner.select("session", F.col("now.name").alias("from_event"), F.col("next.name").alias("to_event")).union(outer)
    per_session = steps.groupBy("session", "from_event", "to_event").agg(F.count(F.lit(1)).alias("n"))
    flow = per_session.groupBy("from_event", "to_event").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions"))
    return flow.withColumn("share_pct", pct(F.col("transitions"), F.sum("transitions").over(Window.partitionBy("from_event"))))


def stage_lists_from_rows(rows: Iterable[Mapping]) -> dict[str, tuple[str, ...]]:
    """Stage lists from rows with ``funnel``, ``stage_order`` and ``stage``, as a table of
    funnels kept by analysts has them."""
    lists: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        lists.setdefault(r["funnel"], []).append((r["stage_order"], r["stage"]))
    return {name: tuple(stage for _, stage in sorted(stages)) for name, stages in lists.items()}


def stage_list_funnels(ev: DataFrame, funnels: Mapping[str, Sequence[str]], spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions per stage of several funnels, those that left before the next stage, and the
    rates from the previous and the first stage.

    ``funnels`` maps names to ordered lists of two or more event names. A stage counts every
    session with such an event, whatever its time and other stages. One scan marks each
    session's events once, however many funnels share them."""
    if short := [name for name, stages in funnels.items() if len(stages) < 2]:
        raise ValueError(f"funnels need two stages or more: {', '.join(short)}")
    names = sorted({s for stages in funnels.values() for s in stages})
    column = {name: f"has_{i}" for i, name in enumerate(names)}
    event = F.col(spec.event)
    marks = ev.where(F.col(spec.session).isNotNull() & event.isin(names)).groupBy(spec.session).agg(
        *[presence_flag(event == name).alias(c) for name, c in column.items()])

    def has(name: str) -> Column:
        return F.col(column[name]) == 1

    steps = sorted({pair for stages in funnels.values() for pair in zip(stages, stages[1:])})
    left = {pair: f"left_{i}" for i, pair in enumerate(steps)}
    counts = marks.agg(*[F.count_if(has(n)).alias(f"n_{c}") for n, c in column.items()],
                       *[F.count_if(has(a) & ~has(b)).alias(c) for (a, b), c in left.items()])
    none = F.lit(None).cast("long")
    rows = [
        F.struct(F.lit(name).alias("funnel"), F.lit(i + 1).alias("stage_order"), F.lit(stage).alias("stage"),
                 F.col(f"n_{column[stage]}").alias("sessions"),
                 (F.col(left[stage, stages[i + 1]]) if i + 1 < len(stages) else none).alias("left_before_next"),
                 (F.col(f"n_{column[stages[i - 1]]}") if i else none).alias("previous"),
                 F.col(f"n_{column[stages[0]]}").alias("first"))
        for name, stages in funnels.items() for i, stage in enumerate(stages)
    ]
    return counts.select(F.inline(F.array(*rows))).select(
        "funnel", "stage_order", "stage", "sessions", "left_before_next",
        pct(F.col("sessions"), F.col("previous")).alias("step_pct"), pct(F.col("sessions"), F.col("first")).alias("overall_pct"))


def category_cross_sell(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, category: str = "product_category") -> DataFrame:
    """Buyers of each pair of product categories, with the lift over buying both by chance.

    Visitors with the same set of categories are counted together first, so pairs are built
    once for each set that occurs and not for each visitor."""
    user, value = F.col(spec.user), F.col(category)
    bought = ev.where(is_stage(spec, spec.last) & user.isNotNull() & value.isNotNull())
    sets = bought.groupBy(user).agg(F.array_sort(F.collect_set(value)).alias("bought")).groupBy("bought").agg(F.count(F.lit(1)).alias("visitors"))
    buyers = sets.select(F.explode("bought").alias("category"), "visitors").groupBy("category").agg(F.sum("visitors").alias("buyers"))
    firsts = sets.where(F.size("bought") > 1).select("bought", "visitors", F.posexplode("bought").alias("place", "category_a"))
    pairs = firsts.select("category_a", F.explode(F.slice("bought", F.col("place") + 2, F.size("bought"))).alias("category_b"), "visitors")
    both = pairs.groupBy("category_a", "category_b").agg(F.sum("visitors").alias("buyers_both"))
    a = buyers.select(F.col("category").alias("category_a"), F.col("buyers").alias("buyers_a"))
    b = buyers.select(F.col("category").alias("category_b"), F.col("buyers").alias("buyers_b"))
    everyone = sets.agg(F.sum("visitors")).scalar()
    lift = F.col("buyers_both") * everyone.cast("double") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return both.join(a, "category_a").join(b, "category_b").select("category_a", "category_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))
