"""Check-ins enriched as they arrive, appended to a file table exactly once.

The enrichment is row-level (venue position from a static venues table, cell,
offset distance, parsed time), so the stream needs no state; the file sink's
commit log together with the checkpoint makes a restart neither drop nor
repeat output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from venuescope.operators.checkins import enrich_rows
from venuescope.streaming.activity import read_checkin_stream


def start_enrichment(spark: SparkSession, input_dir: str, venues: DataFrame, output_path: str,
                     checkpoint_path: str, max_files_per_trigger: int = 1,
                     available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Start the streaming enrichment; it resumes from ``checkpoint_path`` if present."""
    stream = read_checkin_stream(spark, input_dir, max_files_per_trigger, fmt)
    writer = (enrich_rows(stream, venues).writeStream.outputMode("append").format(fmt)
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
