"""Streaming validation gives the batch result and resumes without writing a file twice."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from peopledq.streaming.incremental import start_people_validation, validate_people_rows
from peopledq.functions.frames import COPY_KEYS


def test_stream_matches_batch_and_resumes(spark, small_dir):
    run = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(run, "incoming")
    os.makedirs(source)
    shutil.copy(os.path.join(small_dir, "people.parquet"), os.path.join(source, "part-1.parquet"))
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    start_people_validation(spark, source, out, ckpt, "2025-06-30").awaitTermination()
    streamed = spark.read.parquet(out)
    batch = validate_people_rows(spark.read.parquet(source).dropDuplicates(list(COPY_KEYS["people"])), "2025-06-30")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    start_people_validation(spark, source, out, ckpt, "2025-06-30").awaitTermination()
    assert spark.read.parquet(out).count() == batch.count()
    assert streamed.where(F.col("dob_validation_status").isNull()).count() == 0


def test_late_rows_and_repeats_of_a_second_file(spark, small_dir):
    run = tempfile.mkdtemp(prefix="stream-")
    source, out, ckpt = (os.path.join(run, x) for x in ("incoming", "out", "ckpt"))
    people = spark.read.parquet(os.path.join(small_dir, "people.parquet")).dropDuplicates(list(COPY_KEYS["people"]))
    ordered = people.orderBy(F.desc("last_update_date"), "person_id")
    newest, oldest = ordered.limit(20), people.orderBy("last_update_date", "person_id").limit(5)
    newest.coalesce(1).write.mode("append").parquet(source)
    start_people_validation(spark, source, out, ckpt, "2025-06-30").awaitTermination()
    oldest.unionByName(newest.limit(3)).coalesce(1).write.mode("append").parquet(source)
    start_people_validation(spark, source, out, ckpt, "2025-06-30").awaitTermination()
    streamed = spark.read.parquet(out)
    batch = validate_people_rows(newest.unionByName(oldest), "2025-06-30").select(*streamed.columns)
    assert streamed.count() == 25
    assert streamed.exceptAll(batch).count() == 0
