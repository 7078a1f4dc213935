"""Form validation as form files land.

A form's validity depends on its own line only, so this is a stateless
stream: each micro-batch stages its lines, keeps the invalid ones with their
reason, and appends them to a Parquet sink whose commit log (with the
checkpoint) makes every file count exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from debtlens.operators import stage
from debtlens.policy import DEFAULT_POLICY, Policy
from debtlens.sources.files import FORM_FILE_OPTIONS, FORM_FILE_SCHEMA


def form_file_stream(spark: SparkSession, landing_glob: str, files_per_trigger: int = 1) -> DataFrame:
    """Form CSV files as a stream, oldest first, read as ``sources.files.read_form_files`` does."""
    stream = (
        spark.readStream.schema(FORM_FILE_SCHEMA)
        .options(**FORM_FILE_OPTIONS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .csv(landing_glob)
    )
    return stream.select(F.col("_metadata.file_name").alias("source_file"), *FORM_FILE_SCHEMA.names)


def start_form_quarantine(
    raw_stream: DataFrame, sink: str, checkpoint: str, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    quarantined = stage.quarantine_forms(stage.stage_forms(raw_stream, policy), policy)
    return (
        quarantined.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def quarantined_now(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)
