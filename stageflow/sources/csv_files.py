"""CSV files whose columns are found by the header line of each file."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Text that no field holds, so that only an unquoted empty field is NULL and ``""`` is empty text.
_NO_TEXT = "\u0000"
_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": _NO_TEXT, "emptyValue": "", "enforceSchema": True}


class MissingColumn(ValueError):
    """A file's header line lacks a column that the load needs."""


def _one_slash(path: str) -> str:
    """A path with one slash after its scheme, as the same file may be listed with three."""
    return re.sub(r"^(\w+:)/+", r"\1/", path)


def _files(spark: SparkSession, source: str) -> list[Row]:
    """For each file its header line and whether a record may span lines.

    Inside quotes every line break follows an odd number of quotes, and a carriage return
    that doesn't end its line may be text too. The lines are only scanned and aggregated; the
    driver gets one row for each file, as it does from Spark's own file listing."""
    text = spark.read.option("lineSep", "\n").text(source)
    lines = text.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("place"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    spans = (quotes % 2 == 1) | F.contains(F.regexp_replace("value", r"\r\z", ""), F.lit("\r"))
    in_first = F.when(F.col("block") == 0, F.col("place"))
    found = lines.groupBy("path").agg(F.min_by("value", in_first).alias("header"), F.bool_or(spans).alias("spans")).collect()
    seen = {_one_slash(r.path) for r in found}
    return found + [Row(path=p, header="", spans=False) for p in sorted(text.inputFiles()) if _one_slash(p) not in seen]


def _as_pattern(path: str) -> str:
    """The path pattern that fits just the file with this URL-encoded path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(path))


def _positions(header: str, path: str, columns: Sequence[str]) -> tuple[str, ...]:
    """The field names for reading a file: wanted ones by their name, others by their place."""
    names = [n.strip().lower() for n in next(csv.reader([header.lstrip("\ufeff").rstrip("\r")]), [])]
    for column in columns:
        if names.count(column.lower()) != 1:
            fault = "has no column" if column.lower() not in names else "has more than one column"
            raise MissingColumn(f"{path} {fault} named {column}")
    wanted = {c.lower(): c for c in columns}
    return tuple(wanted.get(n, f"_other{i}") for i, n in enumerate(names))


def read_csv_by_header(spark: SparkSession, source: str, columns: Sequence[str]) -> DataFrame:
    """The named text columns of all CSV files under ``source``.

    Each file's own header line says where its columns are, whatever their order and case;
    other columns are ignored. A file that lacks one of ``columns``, or has it twice, raises
    :class:`MissingColumn` before any row is read. Fields may be quoted, with quotes doubled
    inside; an empty field without quotes is NULL. In files whose lines end in a carriage
    return and a line feed, such a pair inside a field is read as a line feed.

    Files with the same columns are read together. Large files are split among tasks, unless
    one has line breaks inside its fields: such a file is read by one task."""
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
    for file in _files(spark, source):
        layouts[_positions(file.header, file.path, columns), file.spans].append(_as_pattern(file.path))
    if not layouts:
        raise FileNotFoundError(f"{source} holds no CSV file")
    parts = []
    for (fields, spans), paths in layouts.items():
        schema = StructType([StructField(f, StringType()) for f in fields])
        parts.append(spark.read.options(**_OPTIONS, multiLine=spans).schema(schema).csv(paths).select(*columns))
    return reduce(DataFrame.union, parts)
