"""Streaming jobs: restart without loss or repeats, and compaction of their output."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adtrail.operators import reports as R
from adtrail.sources.raw_log import typed_log_from_lines
from adtrail.streaming import jobs as S
from tests.helpers import tables_dir

LINES_SCHEMA = "line_id bigint, file string, line_no int, received_at timestamp_ntz, line string"


def test_region_report_stream_survives_restart_and_compaction(spark, scratch_dir):
    lines = spark.read.schema(LINES_SCHEMA).parquet(
        os.path.join(tables_dir("sf0.001"), "ad_log_lines.parquet"))
    landing, ck, out = (os.path.join(scratch_dir, p) for p in ("landing", "ck", "out"))
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=5)
    for i, part in enumerate(parts):
        part.repartition(2).write.parquet(os.path.join(landing, f"wave{i}"))
        S.run_region_report(spark, os.path.join(landing, "*"), lines.schema, ck, out)
        if i == 1:
            # The next batch was being written when the stream stopped; it will be replayed.
            half = spark.read.parquet(f"{out}/batch=1").limit(1)
            half.write.parquet(f"{out}/batch=2")
            assert S.compact(spark, out, R.REGION_KEYS, ck) == 1
    got = sorted(tuple(r) for r in S.read_region_report(spark, out).collect())
    expected = R.region_report(typed_log_from_lines(lines)).select(*S.read_region_report(spark, out).columns)
    assert got == sorted(tuple(r) for r in expected.collect())
    total = S.read_region_report(spark, out).agg(F.sum("raw_requests")).first()[0]
    assert total == R.region_report(typed_log_from_lines(lines)).agg(F.sum("raw_requests")).first()[0]


def test_persons_stream_matches_batch_components(spark, scratch_dir):
    from adtrail.operators import identity as I

    lines = spark.read.schema(LINES_SCHEMA).parquet(
        os.path.join(tables_dir("sf0.001"), "ad_log_lines.parquet"))
    landing, ck, out = (os.path.join(scratch_dir, p) for p in ("landing", "ck", "out"))
    for i, part in enumerate(lines.randomSplit([1.0, 1.0], seed=9)):
        part.repartition(3).write.parquet(os.path.join(landing, f"wave{i}"))
        # One file per micro-batch, so persons are merged across several batches.
        S.run_identity_components(spark, os.path.join(landing, "*"), lines.schema, ck, out,
                                  files_per_batch=1)
    got = {tuple(r) for r in S.read_identity_components(spark, out).select("id", "component").collect()}
    expected = {tuple(r) for r in I.log_components(typed_log_from_lines(lines)).collect()}
    assert got == expected
