"""Replay an archived feed through streaming jobs to backtest them or rebuild their output."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flowguard.functions.times import epoch_seconds
from flowguard.sources.batches import DEFAULT_BATCHES, batch_number
from flowguard.storage import files
from flowguard.streaming.feed import FeedInbox
from flowguard.streaming.job import Output, catch_up

_RECORDS_PER_TASK = 1_000_000
# Far enough past the last record to close all hourly and session windows.
_CLOSING_TIME = timedelta(days=1)


def replay(
    records: DataFrame,
    inbox: FeedInbox,
    *outputs: Output,
    min_batches: int = DEFAULT_BATCHES,
) -> None:
    """Deliver ``records`` to an empty inbox in arrival order, then send a final heartbeat.

    The outputs read from that inbox and resume from their checkpoints after each delivered batch.
    Larger feeds are split into more batches, so that each one fits the cluster's capacity.
    """
    spark = records.sparkSession
    record_count, max_received_at = records.agg(
        count("*"), F.max("received_at")
    ).first()
    if not record_count:
        return
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = math.ceil(record_count / _RECORDS_PER_TASK)
    batch_id_col = batch_number(
        records,
        epoch_seconds("received_at"),
        max(min_batches, math.ceil(num_tasks / num_cores)),
    )
    staging_dir = f"{inbox.folder}/staged"
    records.withColumn("delivery", batch_id_col).write.parquet(
        staging_dir, partitionBy="delivery"
    )
    batch_ids = sorted(
        int(name.partition("=")[2]) for name in files.list_names(spark, staging_dir)
    )

    # Each state partition costs a commit per batch, and AQE never coalesces them.
    partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), max(num_cores, num_tasks)
    )
    for batch_id in batch_ids:
        is_last = batch_id == batch_ids[-1]
        inbox.deliver(f"{staging_dir}/delivery={batch_id}", f"{batch_id:06d}")
        if is_last:
            inbox.advance_clock(max_received_at + _CLOSING_TIME)
        settings = {
            "spark.sql.shuffle.partitions": str(partitions),
            # Only needed at the end; until then the next batch closes windows behind the watermark.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(is_last).lower(),
        }
        catch_up(*outputs, settings=settings)
