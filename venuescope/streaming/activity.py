"""Per-user check-in counts kept current while check-ins arrive as a stream.

State is kept per (user_id, venue_id) pair by a streaming aggregation, so it is
spread over all tasks by hash and checkpointed with the query. Each micro-batch
appends the new counts of the pairs that it changed, and of no others. A pair's
count only grows, so readers take its largest; a batch that is run again after
a restart appends the same counts, and nothing is counted twice.

Every ``BATCHES_PER_GENERATION`` batches a new generation of the table begins. Its first
batch brings the latest count of every pair along, so earlier generations are no longer needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuescope import schemas
from venuescope.storage import own_folder, remove_own_folder

BATCHES_PER_GENERATION = 100


def read_checkin_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int = 1,
                        fmt: str = "parquet") -> DataFrame:
    """Check-ins arriving as files in ``input_dir``, oldest file first."""
    return (spark.readStream.schema(schemas.CHECKINS).format(fmt)
            .option("maxFilesPerTrigger", max_files_per_trigger).load(input_dir))


def pair_counts(checkins: DataFrame) -> DataFrame:
    """Running check-in count per (user_id, venue_id); NULL ids form their own pairs."""
    return checkins.groupBy("user_id", "venue_id").agg(F.count(F.lit(1)).alias("n"))


def user_totals(pairs: DataFrame) -> DataFrame:
    """Per user: total_chk (all check-ins) and distinct_chk (distinct non-NULL venues)."""
    return pairs.groupBy("user_id").agg(F.sum("n").cast("long").alias("total_chk"),
                                         F.count("venue_id").alias("distinct_chk"))


def start_activity_counts(spark: SparkSession, input_dir: str, output_path: str, checkpoint_path: str,
                          max_files_per_trigger: int = 1, available_now: bool = True,
                          fmt: str = "parquet") -> StreamingQuery:
    """Start the streaming job; it resumes from ``checkpoint_path`` if that holds a checkpoint."""
    pairs = pair_counts(read_checkin_stream(spark, input_dir, max_files_per_trigger, fmt))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        generation = epoch_id // BATCHES_PER_GENERATION
        folder = f"{output_path}/generation={generation}"
        if generation and epoch_id % BATCHES_PER_GENERATION == 0:
            batch = latest_counts(batch.sparkSession, output_path, generation, fmt).unionByName(batch)
        if epoch_id % BATCHES_PER_GENERATION == 0:
            own_folder(batch.sparkSession, folder)
        batch.write.mode("append").format(fmt).save(folder)
        # Readers may be at the generation before this one.
        remove_own_folder(batch.sparkSession, f"{output_path}/generation={generation - 2}")

    writer = (pairs.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_counts(spark: SparkSession, output_path: str, before: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The latest count of each pair, from the last two generations (of those before one, if given).

    The last one may still be in the making; the one before it is whole.
    """
    changes = spark.read.format(fmt).load(output_path)
    if before is not None:
        changes = changes.where(F.col("generation") < before)
    last = changes.agg(F.max("generation")).first()[0]
    return (changes.where(F.col("generation") >= (last or 0) - 1)
            .groupBy("user_id", "venue_id").agg(F.max("n").alias("n")))


def read_activity_counts(spark: SparkSession, output_path: str, fmt: str = "parquet") -> DataFrame:
    """The current totals per user, from the latest count of each pair."""
    return user_totals(latest_counts(spark, output_path, fmt=fmt))
