"""Replay historical data through a streaming job to backfill its tables or test its configuration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom import files
from fleetloom.operators.keyed import union_by_name
from fleetloom.operators.ranges import quantile_boundaries, range_index
from fleetloom.streaming.job import StreamJob
from fleetloom.workspace import new_scratch_path


def replay(
    job: StreamJob, arrival_order: Column, *feeds: DataFrame, num_batches: int = 3
) -> DataFrame:
    """Replay each feed as a separate stream, ordered by the integer `arrival_order`, and return the job's result.

    For each batch, the job resumes from its checkpoint and then stops, as a scheduled run would.
    """
    spark = job.spark
    scratch_dir = new_scratch_path(spark, "replay")
    landing_dirs = [
        files.make_folder(spark, f"{scratch_dir}/landing-{feed_index}")
        for feed_index in range(len(feeds))
    ]
    files.remove_at_exit(spark, scratch_dir)
    history_df = union_by_name(
        *(
            feed.withColumn("feed", F.lit(feed_index))
            for feed_index, feed in enumerate(feeds)
        )
    )
    boundaries = quantile_boundaries(history_df, arrival_order, num_batches)
    batched_df = history_df.withColumn(
        "delivery", range_index(arrival_order, boundaries)
    )
    batched_df.write.partitionBy("delivery", "feed").parquet(f"{scratch_dir}/due")
    for batch_index in range(len(boundaries) + 1):
        for feed_index, landing_dir in enumerate(landing_dirs):
            if files.exists(
                spark,
                staged_path := f"{scratch_dir}/due/delivery={batch_index}/feed={feed_index}",
            ):
                files.rename(spark, staged_path, f"{landing_dir}/{batch_index}")
        job.start(*landing_dirs).awaitTermination()
    return job.result()
