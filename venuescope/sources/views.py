"""Publishing source and derived tables under fixed names for SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(frames: dict[str, DataFrame]) -> None:
    """Register every frame as a temporary view under its name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def view_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: view_name and the row count a SQL count over it returns."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}") for n in names]
    return reduce(DataFrame.unionByName, parts).select("view_name", F.col("rows").cast("long"))
