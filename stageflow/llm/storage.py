"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stageflow.sources.sinks import run_dir


def stored(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """``df`` written once to a fresh folder under ``spark.checkpoint.dir`` and read back.

    The copy cuts the lineage: whatever fails later is recomputed from these files and not
    from the start. Folders stay until the cluster's own clean-up of that directory, since
    the caller's lazy result still reads them."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
