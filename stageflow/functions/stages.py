"""Stage lookups on the event-name column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.spec import FunnelSpec, Stage


def is_stage(spec: FunnelSpec, stage: Stage, event: Column | None = None) -> Column:
    """True when the event name equals the stage's event name exactly (NULL-safe: false)."""
    col = F.col(spec.event) if event is None else event
    return col.eqNullSafe(F.lit(stage.event))


def stage_number(spec: FunnelSpec, event: Column | None = None) -> Column:
    """Stage number of an exact stage name; NULL for other and NULL names."""
    col = F.col(spec.event) if event is None else event
    expr = None
    for s in spec.stages:
        expr = (F.when if expr is None else expr.when)(col == F.lit(s.event), F.lit(s.num))
    return expr


def stage_name(spec: FunnelSpec, number: Column) -> Column:
    """Stage name of a stage number; NULL for numbers outside the funnel."""
    expr = None
    for s in spec.stages:
        expr = (F.when if expr is None else expr.when)(number == F.lit(s.num), F.lit(s.event))
    return expr


def presence_flag(condition: Column) -> Column:
    """Aggregate: 1 if any row of the group meets the condition, else 0 (an int)."""
    return F.max(F.when(condition, 1).otherwise(0)).cast("int")
