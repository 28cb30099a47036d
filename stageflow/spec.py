"""Funnel specification: the ordered stages and the column names the operators use."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Stage:
    """One funnel stage.

    ``event`` is the exact event name that marks the stage, ``key`` the short name used in
    flag columns (``reached_<key>``) and ``label`` the name of the stage's count column.
    """

    num: int
    event: str
    key: str
    label: str


# The shop funnel: stage number, exact event name, short key, count-column label.
SHOP_STAGES = (
    Stage(1, "Browse", "browse", "browse"),
    Stage(2, "Add to Cart", "cart", "add_to_cart"),
    Stage(3, "Checkout", "checkout", "checkout"),
    Stage(4, "Purchase", "purchase", "purchase"),
)


@dataclass(frozen=True)
class FunnelSpec:
    """Ordered stages plus the names of the typed event columns.

    Operators take an optional ``spec``; the default describes the typed event table
    produced by :func:`stageflow.sources.events.type_events`.
    """

    stages: tuple[Stage, ...] = SHOP_STAGES
    session: str = "session_id"
    user: str = "user_id"
    time: str = "event_time"
    event: str = "event_name"
    revenue: str = "revenue"
    segments: tuple[str, ...] = field(default=("device", "region", "channel", "product_category"))

    def __post_init__(self) -> None:
        nums = [s.num for s in self.stages]
        if nums != list(range(1, len(nums) + 1)):
            raise ValueError("stages must be numbered 1..n in order")
        if len({s.event for s in self.stages}) != len(self.stages):
            raise ValueError("stage event names must be distinct")

    @property
    def first(self) -> Stage:
        return self.stages[0]

    @property
    def last(self) -> Stage:
        return self.stages[-1]

    def stage(self, key: str) -> Stage:
        for s in self.stages:
            if s.key == key:
                return s
        raise KeyError(key)

    @classmethod
    def from_rows(cls, rows, **kwargs) -> "FunnelSpec":
        """Build a spec from rows shaped like the stage table
        (``stage_num, event_name, stage_key, count_label``)."""
        stages = sorted(
            (Stage(int(r["stage_num"]), r["event_name"], r["stage_key"], r["count_label"]) for r in rows),
            key=lambda s: s.num,
        )
        return cls(stages=tuple(stages), **kwargs)


DEFAULT_SPEC = FunnelSpec()
