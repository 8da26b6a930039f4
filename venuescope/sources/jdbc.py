"""Parallel reads of the source tables from a relational database over JDBC.

Each table is split into ranges on a numeric column. Spark's partitioned JDBC
read puts rows below the lower bound and NULLs into the first range and rows
above the upper bound into the last, so every row is read exactly once for any
bounds and range count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuescope import schemas
from venuescope.sources.tables import Sources, conform


def read_table(spark: SparkSession, url: str, table: str, driver: str, column: str,
               lower: int, upper: int, num_partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table in ``num_partitions`` ranges of ``column`` between the bounds."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("driver", driver).option("partitionColumn", column)
              .option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_sources(spark: SparkSession, url: str, driver: str, bounds: dict[str, tuple[int, int]],
                 num_partitions: int, properties: dict[str, str] | None = None,
                 table_names: dict[str, str] | None = None) -> Sources:
    """Read the five sources, each split on its split column, and conform them."""
    names = table_names or {n: n for n in schemas.SOURCE_NAMES}
    frames = {}
    for n in schemas.SOURCE_NAMES:
        lo, hi = bounds[n]
        raw = read_table(spark, url, names[n], driver, schemas.SPLIT_COLUMNS[n], lo, hi,
                         num_partitions, properties)
        frames[n] = conform(n, raw.toDF(*[c.lower() for c in raw.columns]))
    return Sources(**frames)
