"""Table sinks: replace, store for reuse, and CSV export.

Writes go through Spark's writers, so they run on the executors and a rerun replaces the
previous copy instead of adding to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/stageflow/{job}-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, target: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` to ``target`` (a path, or a catalog table when ``fmt`` is 'table'),
    replacing any previous copy, so that a rerun leaves exactly one copy. Parquet files are
    compressed with zstd, which keeps tables of events a good deal smaller than the default."""
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "table":
        writer.saveAsTable(target)
    else:
        writer.format(fmt).save(target)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared one and read back, for results
    that several later steps use. Lost executors then cost no recomputation from the start."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed_table(df: DataFrame, target: str, key: str, buckets: int) -> Iterator[DataFrame]:
    """``df`` stored at ``target`` in buckets of ``key``, replacing any previous copy, and read
    back so that steps which group by ``key``, alone or with other columns, need no shuffle.

    Spark only knows buckets from its catalog. The table has a name there while the context
    lasts; its files stay and can be read by their path like those of :func:`replace_table`.
    Rows with the same key, NULL included, are in one bucket."""
    spark, name = df.sparkSession, f"stageflow_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("compression", "zstd")
    writer.option("path", target).bucketBy(buckets, key).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def read_table(spark: SparkSession, target: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`replace_table`."""
    if fmt == "table":
        return spark.table(target)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(target)


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _map_texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType == StringType() else F.col(f"`{f.name}`") for f in df.schema])


def export_csv(df: DataFrame, target: str) -> None:
    """Write ``df`` as a CSV folder with one header line, replacing an earlier export.

    Quotes and embedded line breaks are escaped, outer blanks are kept, NULL is written as
    ``\\N`` and the empty string as ``""``, so the two stay apart, and timestamps keep
    microseconds. Text that starts with a backslash gets another one before it, so that the
    text ``\\N`` is no NULL.
    """
    writer = _map_texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)).write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(target)


def read_csv_export(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with the given column names and types."""
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    table = reader.option("mode", "FAILFAST").csv(target)
    return _map_texts(table, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))
