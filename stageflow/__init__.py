"""stageflow: conversion-funnel analytics on clickstream events, built on Spark DataFrames.

The library types a raw event extract, audits it, rolls events up into sessions and
reports stage conversion, drop-off, abandonment, time to convert, revenue and calendar
trends, plus the flat session table and dashboard datasets built on it.

Every operator is a lazy ``DataFrame -> DataFrame`` function composed from Spark's
built-in functions; nothing is collected to the driver.
"""

from stageflow.spec import DEFAULT_SPEC, FunnelSpec, Stage

__all__ = ["DEFAULT_SPEC", "FunnelSpec", "Stage"]
