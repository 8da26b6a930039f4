"""Taking in check-ins as they arrive: each once, sound and faulty ones in tables of their own.

Copies of a check-in are alike, so they have the same faults and meet in the
same of the two streams. Each stream remembers only the ids of its own table,
for as long as it runs, because a copy may arrive at any later time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuescope.operators.checkins import conform_checkins
from venuescope.streaming.activity import read_checkin_stream

#: Keeps the ids seen so far on disk rather than in the executors' memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

INTAKE = ("id long, user_id long, venue_id long, c_latitude double, c_longitude double, created_at timestamp, "
          "faults array<string>")


def with_faults(checkins: DataFrame, users: DataFrame, venues: DataFrame) -> DataFrame:
    """Conformed check-ins with ``faults``: which of ``user``, ``venue`` and ``time`` are unknown or invalid."""
    rows = conform_checkins(checkins)
    for name, known in (("user", users), ("venue", venues)):
        ids = known.select(F.col("id").alias(f"{name}_id"), F.lit(True).alias(f"known_{name}")).distinct()
        rows = rows.join(ids, f"{name}_id", "left")
    faults = F.array_compact(F.array(F.when(F.col("known_user").isNull(), F.lit("user")), F.when(F.col("known_venue").isNull(), F.lit("venue")),
                                     F.when(F.col("created_at").isNull(), F.lit("time"))))
    return rows.select("id", "user_id", "venue_id", "c_latitude", "c_longitude", "created_at", faults.alias("faults"))


def start_intake(spark: SparkSession, input_dir: str, users: DataFrame, venues: DataFrame, output_path: str,
                 checkpoint_path: str, max_files_per_trigger: int = 1, available_now: bool = True) -> list[StreamingQuery]:
    """Start both streams, which append to ``<output_path>/sound`` and ``<output_path>/quarantine``.

    They resume from ``checkpoint_path``. The file sink's log and the stored ids
    together make sure that nothing is lost or written twice.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    started = []
    for table, wanted in (("sound", F.size("faults") == 0), ("quarantine", F.size("faults") > 0)):
        arriving = read_checkin_stream(spark, input_dir, max_files_per_trigger)
        writer = (with_faults(arriving, users, venues).where(wanted).dropDuplicates(["id"]).writeStream.outputMode("append")
                  .format("parquet").option("path", f"{output_path}/{table}").option("checkpointLocation", f"{checkpoint_path}/{table}"))
        started.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return started


def read_intake(spark: SparkSession, output_path: str) -> DataFrame:
    """Sound and quarantined check-ins together; ``faults`` is empty for the sound ones."""
    tables = spark.read.schema(INTAKE)
    return tables.parquet(f"{output_path}/sound").unionByName(tables.parquet(f"{output_path}/quarantine"))
