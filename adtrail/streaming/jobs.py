"""Streaming jobs: keep reports, profiles and persons up to date as log files arrive.

Raw log files land in a folder and are read as a stream, each line typed exactly as batch
ingest types it.  Progress (file offsets and aggregation state) lives in a checkpoint folder,
so a stopped job resumes where it stopped.

Exactly-once output without a transactional table format: every micro-batch writes its rows
to a folder named by its batch id, overwriting that folder.  A batch that is replayed after a
failure has the same id and the same input, so it rewrites the same folder with the same rows.

* Aggregations (region report, hourly measures, device profiles) run as stateful streaming
  aggregations in update mode: a batch writes the new totals of the keys it touched, and the
  current result is each key's row from its latest batch.  Late lines simply update their
  own key, however late they are; no watermark drops them.  ``compact`` folds the batches
  into a snapshot from time to time, so reading the result does not grow with the stream.
* Persons are re-linked per batch: the batch's new id links are merged with the previous
  batch's labels, and only persons touched by new links are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.ids import has_device_id, primary_id
from adtrail.operators import identity as I
from adtrail.operators import reports as R
from adtrail.operators.tags import tag_events
from adtrail.sources.raw_log import typed_log_from_lines

BATCH = "batch"
VERSION = "version"
LATEST = "_latest"
# Folder and marker of the compacted result of a streaming aggregation.  Names starting with
# an underscore are not read as batch folders.
SNAPSHOT = "_snapshot"
SNAPSHOT_MARK = "_snapshot_latest"


def line_stream(spark: SparkSession, landing: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines (Parquet files with a ``line`` column) arriving under ``landing``, oldest
    file first.  A micro-batch takes all files that have arrived, unless
    ``max_files_per_trigger`` is given to bound it."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def typed_stream(lines: DataFrame) -> DataFrame:
    """Streamed raw lines typed as ingest types them; short lines dropped."""
    return typed_log_from_lines(lines)


def _run(df: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "update") -> None:
    query: StreamingQuery = (df.writeStream.outputMode(output_mode)
                             .foreachBatch(write_batch)
                             .option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True)
                             .start())
    query.awaitTermination()


def _batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")
    return write_batch


def run_aggregation(agg: DataFrame, checkpoint: str, out: str) -> None:
    """Run a streaming aggregation over everything that has landed, writing each batch's
    updated keys under ``out``."""
    _run(agg, _batch_writer(out), checkpoint)


def _snapshot_version(spark: SparkSession, out: str) -> int | None:
    """The batch id folded into the newest snapshot of ``out``, or None before the first."""
    try:
        row = spark.read.schema(f"{VERSION} bigint").json(f"{out}/{SNAPSHOT_MARK}").first()
    except AnalysisException:
        return None
    return None if row is None else row[VERSION]


def _updates(spark: SparkSession, out: str) -> DataFrame:
    """Batch rows of ``out`` newer than its snapshot, plus the snapshot's rows (as its batch).
    Batch folders up to the snapshot are skipped by partition pruning, so reads stay bounded
    however long the stream has run."""
    batches = spark.read.parquet(out)
    version = _snapshot_version(spark, out)
    if version is None:
        return batches
    snapshot = spark.read.parquet(f"{out}/{SNAPSHOT}/{VERSION}={version}")
    return (batches.filter(F.col(BATCH) > F.lit(version))
            .unionByName(snapshot.withColumn(BATCH, F.lit(version).cast(batches.schema[BATCH].dataType))))


def read_latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current result of a streaming aggregation: each key's row from its latest batch."""
    df = _updates(spark, out)
    values = [c for c in df.columns if c not in keys and c != BATCH]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, out: str, keys: list[str], checkpoint: str) -> int | None:
    """Fold every finished batch into a new snapshot of the current result, so later reads skip
    those batch folders.  Safe to run while the stream runs: a batch is folded only once the
    stream's ``checkpoint`` lists it as committed, so one that is half written or will be replayed
    stays out, and the marker is written after the snapshot.  Returns the batch id folded up to
    (None before the first commit)."""
    commits = spark.read.text(f"{checkpoint}/commits").select("_metadata.file_name")
    last = commits.agg(F.max(F.col("file_name").try_cast("bigint"))).first()[0]
    if last is None:
        return None
    folded = _updates(spark, out).filter(F.col(BATCH) <= F.lit(last))
    values = [c for c in folded.columns if c not in keys and c != BATCH]
    current = (folded.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
               .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))
    current.write.mode("overwrite").parquet(f"{out}/{SNAPSHOT}/{VERSION}={last}")
    spark.range(1).select(F.lit(last).alias(VERSION)).write.mode("overwrite") \
        .json(f"{out}/{SNAPSHOT_MARK}")
    return last


def region_report_stream(lines: DataFrame) -> DataFrame:
    """Funnel measures per province and city over streamed lines."""
    return R.region_report(typed_stream(lines))


def hourly_kpis_stream(lines: DataFrame) -> DataFrame:
    """Funnel measures per request hour (first 13 characters of ``requestdate``)."""
    return R.kpi_report(typed_stream(lines), [F.substring("requestdate", 1, 13).alias("hour")],
                        "funnel")


def device_profiles_stream(lines: DataFrame, apps: DataFrame, stop_words: DataFrame,
                           cells: DataFrame) -> DataFrame:
    """Per-device tag weights over streamed lines; the side tables are static."""
    rows = typed_stream(lines).filter(has_device_id()).withColumn("user_id", primary_id())
    tags = tag_events(rows, apps, stop_words, cells, keep=["user_id"])
    return tags.groupBy("user_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def run_region_report(spark: SparkSession, landing: str, schema, checkpoint: str, out: str,
                      files_per_batch: int | None = None) -> None:
    lines = line_stream(spark, landing, schema, files_per_batch)
    run_aggregation(region_report_stream(lines), checkpoint, out)


def run_hourly_kpis(spark: SparkSession, landing: str, schema, checkpoint: str, out: str,
                    files_per_batch: int | None = None) -> None:
    lines = line_stream(spark, landing, schema, files_per_batch)
    run_aggregation(hourly_kpis_stream(lines), checkpoint, out)


def run_device_profiles(spark: SparkSession, landing: str, schema, checkpoint: str, out: str,
                        apps: DataFrame, stop_words: DataFrame, cells: DataFrame,
                        files_per_batch: int | None = None) -> None:
    lines = line_stream(spark, landing, schema, files_per_batch)
    run_aggregation(device_profiles_stream(lines, apps, stop_words, cells), checkpoint, out)


def read_region_report(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, R.REGION_KEYS)


def read_hourly_kpis(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["hour"])


def read_device_profiles(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["user_id", "tag"])


def merge_components(previous: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Persons after adding the id links of ``new_rows`` (typed log rows) to ``previous``
    labels ``(id, component)``.  Persons that no new link touches keep their labels; the rest
    are recomputed from their old labels (as star edges) and the new links."""
    new_edges = I.identity_edges(new_rows)
    new_ids = I.identity_vertices(new_rows)
    if previous is None:
        return I.connected_components(new_ids, new_edges)
    touched = (previous.join(new_ids, "id", "left_semi").select("component").distinct())
    affected = previous.join(touched, "component", "left_semi")
    untouched = previous.join(touched, "component", "left_anti")
    edges = new_edges.unionByName(
        affected.select(F.col("id").alias("src"), F.col("component").alias("dst")))
    vertices = new_ids.unionByName(affected.select("id")).distinct()
    return (untouched.select("id", "component")
            .unionByName(I.connected_components(vertices, edges)))


def run_identity_components(spark: SparkSession, landing: str, schema, checkpoint: str,
                            out: str, files_per_batch: int | None = None) -> None:
    """Keep persons up to date: each batch writes the full labelling as version ``batch_id``,
    built from version ``batch_id - 1`` and the batch's new links."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        previous = None
        if batch_id > 0:
            previous = spark.read.parquet(f"{out}/{VERSION}={batch_id - 1}")
        labels = merge_components(previous, batch)
        labels.write.mode("overwrite").parquet(f"{out}/{VERSION}={batch_id}")
        # A one-row marker names the newest complete version for readers.
        spark.range(1).select(F.lit(batch_id).alias(VERSION)).write.mode("overwrite") \
            .json(f"{out}/{LATEST}")

    lines = line_stream(spark, landing, schema, files_per_batch)
    _run(typed_stream(lines), write_batch, checkpoint, "append")


def read_identity_components(spark: SparkSession, out: str) -> DataFrame:
    """The latest labelling written by ``run_identity_components``."""
    last = spark.read.schema(f"{VERSION} bigint").json(f"{out}/{LATEST}").first()[VERSION]
    return spark.read.parquet(f"{out}/{VERSION}={last}")
