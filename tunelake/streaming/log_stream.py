"""Structured Streaming jobs over the listening log.

Every job keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off.  Output is exactly-once either through Spark's file sink (append mode) or, for
``foreachBatch`` jobs, by writing each micro-batch into its own partition with dynamic
overwrite: a replayed batch rewrites its partition instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions import epoch_ms_to_timestamp
from tunelake.operators import deal_out
from tunelake.plans import star
from tunelake.plans.store import TableStore
from tunelake.plans.user_state import merge_into_users, state_of_plays
from tunelake.schemas import LOG_RECORD, STAGED_LOG
from tunelake.session import path_exists
from tunelake.sources.json_records import parsed, stage_log_parsed

LOG_FILE_RECORD = T.StructType(LOG_RECORD.fields + [T.StructField("src_file", T.StringType())])

# Rows may arrive up to three days after their event time; one more day of slack.
LATENESS = "4 days"


def read_log_stream(spark: SparkSession, folder: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The log files arriving in ``folder`` as a stream, with the fixed log schema."""
    reader = spark.readStream.schema(LOG_FILE_RECORD).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


# ---------------------------------------------------------------- hourly play counts


def hourly_play_counts(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Plays per (hour of event time, level); each window is emitted once, when final.

    The watermark is taken over every log row, plays or not, so any newer row moves
    event time forward; windows close ``lateness`` after their end.  Plays are counted
    inside the aggregate rather than filtered first, because the optimizer moves a filter
    below the watermark and non-play rows would then no longer advance it.
    """
    ev = stream.where(F.col("ts").isNotNull()).withColumn("event_time", epoch_ms_to_timestamp("ts"))
    ev = ev.withWatermark("event_time", lateness)
    counts = (ev.groupBy(F.window("event_time", "1 hour"), "level")
              .agg(F.count_if(F.col("page") == star.PLAY_PAGE).alias("plays"))
              .where(F.col("plays") > 0))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "level", "plays"
    )


def start_hourly_play_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append final windows to a Parquet folder through the exactly-once file sink."""
    writer = (hourly_play_counts(stream).writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


# ---------------------------------------------------------------- de-duplication with bounded state

_DEDUPE_KEY = [f.name for f in LOG_RECORD.fields]


def _event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date(epoch_ms_to_timestamp("ts")))


def dedupe_batch(batch: DataFrame, out: str) -> None:
    """Write the batch's rows not seen before, one per group, carrying the smallest src_file.

    Earlier output is the state: only the event dates that the batch has rows of are read (equal rows
    have one date), so state stays bounded by event time.  Batch and state are grouped together, in
    one shuffle.  Rewriting a replayed batch finds its own rows already stored and adds nothing.
    """
    spark = batch.sparkSession
    rows = batch.select(*_DEDUPE_KEY, "src_file", F.lit(False).alias("_stored"))
    if path_exists(spark, out):
        dates = [r[0] for r in _event_date(batch).select("event_date").distinct().collect()]
        near = F.col("event_date").isin([d for d in dates if d is not None])
        if None in dates:
            near = near | F.col("event_date").isNull()
        seen = spark.read.parquet(out).where(near).select(*_DEDUPE_KEY, F.lit(None).cast("string").alias("src_file"), F.lit(True).alias("_stored"))
        rows = rows.unionByName(seen)
    groups = deal_out(rows, _DEDUPE_KEY).groupBy(*_DEDUPE_KEY).agg(F.min("src_file").alias("src_file"), F.max("_stored").alias("_stored"))
    _event_date(groups.where(~F.col("_stored")).drop("_stored")).write.mode("append").partitionBy("event_date").parquet(out)


def start_log_dedupe(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(lambda df, _id: dedupe_batch(df, out))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


# ---------------------------------------------------------------- fact rows from the stream

# Batch number in the high bits of a songplay id; Spark's row id (partition index and
# position) fills the 44 bits below, which hold row ids of at most 2,048 partitions.
BATCH_ID_SHIFT, BATCH_PARTITIONS = 44, 1 << 11


def fact_batch(batch: DataFrame, batch_id: int, catalog: DataFrame, out: str) -> None:
    """Match one micro-batch against the static catalogue and store it as its own partition."""
    rows = star.songplay_rows(batch, catalog).coalesce(BATCH_PARTITIONS)
    rows = rows.select(
        (F.lit(batch_id).cast("long") * F.lit(1 << BATCH_ID_SHIFT) + F.monotonically_increasing_id()).alias(
            "songplay_id"),
        *rows.columns,
        F.year("start_time").alias("year"), F.month("start_time").alias("month"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "batch_id").parquet(out))


def start_songplays_append(stream: DataFrame, catalog: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(lambda df, bid: fact_batch(df, bid, catalog, out))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


# ---------------------------------------------------------------- landing ingest: users merge and plays


def ingest_batch(lines: DataFrame, batch_id: int, place: str) -> None:
    """Stage a batch of landing log lines, and note the first and latest play of each of its users.

    Both go to the batch's own partition, below ``log`` and ``user_changes``, so a replayed batch
    rewrites itself, and no table is rewritten however many users there are.
    """
    staged = stage_log_parsed(lines.select("path", parsed("value").alias("m")).where(F.col("m").isNotNull()))
    log = f"{place}/log/batch_id={batch_id}"
    staged.select(*[f.name for f in STAGED_LOG.fields], "path").write.mode("overwrite").parquet(log)
    plays = lines.sparkSession.read.parquet(log).where(
        (F.col("page") == star.PLAY_PAGE) & F.col("user_id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    batch = plays.withColumnsRenamed({"session_id": "sessionId", "item_in_session": "itemInSession", "path": "src_file"})
    state_of_plays(batch).write.mode("overwrite").parquet(f"{place}/user_changes/batch_id={batch_id}")


def publish_users(store: TableStore, place: str) -> None:
    """Bring the stored users up to date with every batch ingested so far.

    The order of batches does not matter, and merging one again changes nothing.
    """
    if path_exists(store.spark, f"{place}/user_changes"):
        merge_into_users(store, store.spark.read.parquet(f"{place}/user_changes").drop("batch_id"))


def read_landing_stream(spark: SparkSession, folder: str, files_per_batch: int = 100, names: str = "*.json") -> DataFrame:
    """Landing log files as a stream of text lines with each line's file path."""
    return (spark.readStream.format("text").option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", names).load(folder)
            .select("value", F.col("_metadata.file_path").alias("path")))


def start_landing_ingest(stream: DataFrame, place: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest arriving files below ``place``; the checkpoint remembers each file, so none is read twice."""
    writer = (stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, place))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)
