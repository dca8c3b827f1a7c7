"""Loading deliveries of raw song and log files into a stored star schema, each exactly once.

A delivery touches every table.  Its steps are merges that can be repeated, and a log of deliveries
says which are complete: one that was stopped is loaded again, a complete one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.plans.loads import merge_batch
from tunelake.plans.store import TableStore
from tunelake.schemas import FACT_COLUMNS, LOG_STAGE_COLUMNS
from tunelake.session import remove_folder, scratch_dir
from tunelake.sources.json_records import stage_song_lines, store_checked_log

DELIVERY = "delivery string, complete boolean, first_id bigint, end_id bigint, rejected_lines bigint"


def delivered_songs(lines: DataFrame) -> DataFrame:
    """Song records of the delivered files, in the catalogue's columns."""
    return stage_song_lines(lines).withColumnRenamed("file_path", "src_file")


def delivered_events(staged: DataFrame) -> DataFrame:
    """Staged log records of the delivered files, in the log's columns, with their line."""
    return staged.withColumnsRenamed({new: raw for raw, new, _ in LOG_STAGE_COLUMNS} | {"path": "src_file"})


def load_delivery(store: TableStore, delivery: str, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge the raw files in ``lines`` into the stored star and return the plays that they added.

    New songs, artists and times are inserted, users change their level only, and plays of songs in
    ``catalog`` or the delivery are appended.  Rejected log input goes to ``rejected_input``.
    Deliveries are loaded one after another; one that was stopped has to be completed first.
    """
    spark = store.spark
    log = store.read("deliveries") if store.exists("deliveries") else spark.createDataFrame([], DELIVERY)
    # The last record of each delivery, the complete one if there is one.
    last = log.groupBy("delivery").agg(F.max(F.struct("complete", "first_id", "end_id")).alias("last")).select("delivery", "last.*")
    stopped = last.where(~F.col("complete") & (F.col("delivery") != delivery)).first()
    if stopped:
        raise RuntimeError(f"complete the stopped delivery {stopped.delivery!r} first")
    record = last.where(F.col("delivery") == delivery).first()
    if record is None:
        first = (store.read("songplays").agg(F.max("songplay_id")).first()[0] or 0) + 1
        store.write(spark.createDataFrame([(delivery, False, first, None, None)], DELIVERY), "deliveries", "append")
    else:
        first = record.first_id
    if record is None or not record.complete:
        # Every table takes its part of the delivery, so the files are parsed once and stored as read.
        staging = scratch_dir(spark, "delivery")
        staged, errors = store_checked_log(lines, f"{staging}/log")
        delivered_songs(lines).write.parquet(f"{staging}/songs")
        merge_batch(store, delivered_events(staged), spark.read.parquet(f"{staging}/songs"), catalog)
        errors = errors.withColumn("delivery", F.lit(delivery))
        if not store.exists("rejected_input") or store.read("rejected_input").where(F.col("delivery") == delivery).isEmpty():
            store.write(errors, "rejected_input", "append")
        rejected = store.read("rejected_input").where(F.col("delivery") == delivery).select("path", "line_no").distinct().count()
        end = (store.read("songplays").agg(F.max("songplay_id")).first()[0] or 0) + 1
        store.write(spark.createDataFrame([(delivery, True, first, end, rejected)], DELIVERY), "deliveries", "append")
        remove_folder(spark, staging)
    else:
        end = record.end_id
    return store.read("songplays").where((F.col("songplay_id") >= first) & (F.col("songplay_id") < end)).select(*FACT_COLUMNS)
