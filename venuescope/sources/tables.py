"""Reading the source tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuescope import schemas


def conform(name: str, df: DataFrame) -> DataFrame:
    """Cast a raw source frame to its declared schema (ratings become double)."""
    schema = schemas.SOURCES[name]
    types = {f.name: f.dataType for f in schema.fields}
    if name == "ratings":
        types["rating"] = T.DoubleType()
    return df.select([F.col(c).cast(t).alias(c) for c, t in types.items()])


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table ``<root>/<name>.<fmt>`` with its declared schema."""
    path = os.path.join(root, f"{name}.{fmt}")
    raw = spark.read.schema(schemas.SOURCES[name]).format(fmt).load(path)
    return conform(name, raw)


@dataclass(frozen=True)
class Sources:
    """The five source tables of one input."""

    users: DataFrame
    venues: DataFrame
    checkins: DataFrame
    ratings: DataFrame
    socialgraph: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in schemas.SOURCE_NAMES}


def read_sources(spark: SparkSession, root: str, fmt: str = "parquet") -> Sources:
    """Read all five sources below ``root``."""
    return Sources(**{n: read_source(spark, root, n, fmt) for n in schemas.SOURCE_NAMES})


def from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Wrap already-loaded frames (for example from JDBC) after conforming them."""
    return Sources(**{n: conform(n, frames[n]) for n in schemas.SOURCE_NAMES})
