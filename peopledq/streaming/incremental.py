"""Incremental validation of people rows as new files arrive, with Structured Streaming.

The name, birth-date and NI-number rules are row-level, so they run unchanged
on each batch of new files.  A version is added only if the results lack it, so
repeated deliveries and restarts add nothing, and rows count however late they come.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peopledq.operators.dob import with_dob_status
from peopledq.operators.names import with_name_steps
from peopledq.operators.nino import with_nino_status
from peopledq.functions.text import yn
from peopledq.schemas import PEOPLE
from peopledq.sources.sinks import read_if_exists

VERSION_KEY = ("person_id", "effective_start_date", "effective_end_date")
OUTPUT_COLUMNS = (
    "person_id", "effective_start_date", "effective_end_date", "last_update_date", "first_name", "last_name",
    "has_name_inconsistency", "has_missing_required", "dob_validation_status", "adjusted_date_of_birth",
    "nino_validation_status", "suggested_nino",
)


def validate_people_rows(people: DataFrame, as_of) -> DataFrame:
    """Name, birth-date and NI-number results per row; works on batch and streaming frames alike."""
    checked = with_nino_status(with_dob_status(with_name_steps(people), as_of))
    return checked.select(
        "person_id", "effective_start_date", "effective_end_date", "last_update_date",
        F.col("_s3_first_name").alias("first_name"), F.col("_s4_last_name").alias("last_name"),
        yn(F.col("_inconsistent")).alias("has_name_inconsistency"),
        yn(F.col("_missing")).alias("has_missing_required"),
        "dob_validation_status", "adjusted_date_of_birth", "nino_validation_status", "suggested_nino",
    )


def start_people_validation(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, as_of,
                            available_now: bool = True) -> StreamingQuery:
    """Validate every people file that lands in ``source_dir`` and append the results to ``out_dir``.

    ``checkpoint_dir`` must be a shared folder: it holds the stream's progress,
    so a restarted query resumes where it stopped and writes each file once.
    """
    def add_new(batch: DataFrame, _: int) -> None:
        rows = validate_people_rows(batch.dropDuplicates(list(VERSION_KEY)), as_of)
        known = read_if_exists(batch.sparkSession, out_dir)
        if known is not None:
            known = known.select(*[F.col(k).alias(f"_known_{k}") for k in VERSION_KEY])
            same = [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in VERSION_KEY]
            rows = rows.join(known, reduce(Column.__and__, same), "left_anti")
        rows.write.mode("append").parquet(out_dir)

    stream = spark.readStream.schema(PEOPLE).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(add_new).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
