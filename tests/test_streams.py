"""Tests for streaming jobs with duplicates across batches, late backfill and mid-batch failures."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetloom.functions.times import DAY, HOUR, MILLISECOND, SECOND
from fleetloom.session import TASK_ROWS
from fleetloom.store.table import VersionedTable
from fleetloom.streaming.flights import TimeRepairStream
from fleetloom.streaming.job import StreamJob
from fleetloom.streaming.live_link import (
    LatestValuesStream,
    LinkSessionStream,
    LiveRollupStream,
)
from fleetloom.streaming.memory import SeriesStateStore
from fleetloom.streaming.topics import (
    FramePairStream,
    LeafIngestStream,
    SensorAlertStream,
    TopicRateStream,
)
from tests.helpers import assert_same_rows, encode_payload, table


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a job on two batches, failing the second just before it writes `last_table`, then restart the job."""

    def fail_write(*_, **__):
        raise OSError("stopped for the test")

    def run_batches(
        job: StreamJob,
        first_batch: list[tuple],
        second_batch: list[tuple],
        last_table: VersionedTable,
    ) -> None:
        landing_dir = f"{tmp_path}/landing"
        table(spark, job.source, first_batch).coalesce(1).write.parquet(
            f"{landing_dir}/first"
        )
        job.start(landing_dir).awaitTermination()
        table(spark, job.source, first_batch + second_batch).coalesce(1).write.parquet(
            f"{landing_dir}/second"
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(last_table, "replace", fail_write)
            job.start(landing_dir).awaitTermination()
        job.start(landing_dir).awaitTermination()

    return run_batches


def write(
    write_id: int,
    time_ns: int,
    value: float = 1.0,
    received_s: int = 1,
    measurement: str = "BAT",
) -> tuple:
    return (
        write_id,
        datetime(1970, 1, 1) + timedelta(seconds=received_s),
        measurement,
        "v",
        time_ns,
        "f",
        value,
        None,
    )


def test_time_repair_resumes_from_last_timestamp(spark, tmp_path, deliver, monkeypatch):
    monkeypatch.setattr(SeriesStateStore, "TIDY_AFTER", 1)
    job = TimeRepairStream(spark, f"{tmp_path}/job")
    events = [("A", 2.0), ("A", 2.0), ("B", 2.0), ("A", 1.0), ("A", 3.0)]
    messages = [
        (1, seq, msg_type, time, None) for seq, (msg_type, time) in enumerate(events)
    ]
    deliver(job, messages[:3], messages[3:], job.tails.seen.table)
    expected_times = [
        2 * SECOND,
        2 * SECOND + 1,
        2 * SECOND,
        2 * SECOND + 2,
        3 * SECOND,
    ]
    assert_same_rows(job.result().select("seq", "time_ns"), enumerate(expected_times))
    assert_same_rows(
        job.tails.table.read().select("msg_type", "seq"), [("A", 4), ("B", 2)]
    )


def test_leaf_ingest_deduplicates_leaves_and_updates_registry(spark, tmp_path, deliver):
    job = LeafIngestStream(spark, f"{tmp_path}/job")
    first_batch = [(1, 5, "t", 0, DAY, encode_payload(a=1)), (1, 6, "t", 0, DAY, b"{")]
    deliver(
        job,
        first_batch,
        [(1, 0, "t", 0, -1, encode_payload(a=0.5, b=True))],
        job.seen.table,
    )
    assert_same_rows(
        job.result(), [("t/a", "double", 2, -1, DAY), ("t/b", "boolean", 1, -1, -1)]
    )
    assert_same_rows(
        job.leaves.read().select("seq", "column_name"),
        [(5, "t/a"), (0, "t/a"), (0, "t/b")],
    )
    assert_same_rows(job.quarantine.read(), first_batch[1:])


def test_rates_count_late_messages_but_not_duplicates(spark, tmp_path, deliver):
    job = TopicRateStream(spark, f"{tmp_path}/job")
    deliver(
        job,
        [(1, 1, "t", DAY + 4, DAY, b"abc")],
        [(1, 0, "t", DAY + 8, DAY - 1, None)],
        job.seen.table,
    )
    expected_windows = [
        (DAY - 10 * SECOND, 1, 0, 9),
        (DAY - 5 * SECOND, 2, 3, 9),
        (DAY, 1, 3, 4),
    ]
    assert_same_rows(job.result().drop("vehicle", "topic"), expected_windows)


def test_alerts_resume_from_last_moving_average(spark, tmp_path, deliver):
    job = SensorAlertStream(spark, f"{tmp_path}/job")
    messages = [
        (1, seq, "sensor/a", 0, 0, encode_payload(value_raw=value))
        for seq, value in enumerate((0, 100, 40, 44))
    ]
    deliver(job, messages[:2], messages[2:], job.tails.seen.table)
    assert_same_rows(job.result().select("seq", "ema_before"), [(1, 0.0), (3, 13.0)])


def test_frames_are_paired_across_batch_and_day_boundaries(spark, tmp_path, deliver):
    def make_frame(seq: int, node: int, time_ns: int) -> tuple:
        return 1, seq, f"can/0x00{node}", 0, time_ns, encode_payload(data=[0] * 8)

    job = FramePairStream(spark, f"{tmp_path}/job")
    window_end_ns = DAY - 1 + 5 * MILLISECOND
    first_batch = [make_frame(0, 1, DAY - 1), make_frame(1, 2, DAY - 1)]
    deliver(
        job,
        first_batch,
        [make_frame(2, 2, window_end_ns), make_frame(3, 2, window_end_ns + 1)],
        job.seen.table,
    )
    assert_same_rows(job.result().select("temp_seq", "engine_seq"), [(0, 1), (0, 2)])


def test_backfill_does_not_overwrite_latest_value(spark, tmp_path, deliver):
    job = LatestValuesStream(spark, f"{tmp_path}/job")
    deliver(
        job, [write(1, 50, 1.0)], [write(2, 50, 2.0), write(3, 49, 3.0)], job.values
    )
    assert_same_rows(job.result().select("write_id", "value_num"), [(2, 2.0)])


def test_rollup_deduplicates_retries_and_quarantines_late_writes_once(
    spark, tmp_path, deliver
):
    job = LiveRollupStream(spark, f"{tmp_path}/job")
    second_batch = [
        write(2, SECOND, 3.0, received_s=61),
        write(3, SECOND - 1, 9.0, received_s=61),
    ]
    deliver(job, [write(1, 0, 1.0)], second_batch, job.windows)
    assert_same_rows(
        job.result().select("on_time", "late", "max_value", "mean_value"),
        [(2, 1, 3.0, 2.0)],
    )
    assert_same_rows(job.late_writes.read(), second_batch[1:])


def test_late_write_merges_two_sessions(spark, tmp_path, deliver):
    job = LinkSessionStream(spark, f"{tmp_path}/job")
    first_batch = [
        write(1, -DAY),
        write(2, DAY - 10 * SECOND),
        write(3, DAY + 10 * SECOND),
    ]
    deliver(job, first_batch, [write(4, DAY, measurement="GPS")], job.seen.table)
    assert_same_rows(
        job.result(),
        [("v", -DAY, -DAY, 1, 1), ("v", DAY - 10 * SECOND, DAY + 10 * SECOND, 3, 2)],
    )


def test_out_of_order_messages_are_quarantined_once(spark, tmp_path):
    job = TimeRepairStream(spark, str(tmp_path))
    for batch_id, seqs in enumerate([(0, 1, 4, 5), (1, 2, 3), (3, 6)]):
        job.absorb(
            table(spark, job.source, [(1, seq, "A", 1.0, None) for seq in seqs]),
            batch_id,
        )
    assert_same_rows(job.result().select("seq"), zip((0, 1, 4, 5, 6)))
    assert_same_rows(job.set_aside().select("seq"), zip((2, 3)))


@pytest.mark.parametrize(
    ("kind", "main_table"),
    [(LinkSessionStream, "sessions"), (LiveRollupStream, "windows")],
)
def test_batch_rewrites_only_affected_hourly_partitions(
    spark, tmp_path, kind, main_table
):
    job = kind(spark, str(tmp_path))
    times = [
        day * DAY + hour * HOUR + 60 * SECOND
        for day in range(0, 20_000, 5000)
        for hour in range(3)
    ]
    job.absorb(job.prepare(table(spark, job.source, map(write, range(12), times))), 0)
    folders_before = set(getattr(job, main_table).snapshot().folders)
    late_df = job.prepare(table(spark, job.source, [write(99, 61 * SECOND)]))
    assert len(job.seen.near(late_df).inputFiles()) == 1
    job.absorb(late_df, 1)
    assert (
        len(folders_before),
        len(folders_before - set(getattr(job, main_table).snapshot().folders)),
    ) == (12, 1)
    assert job.result().count() == 12


def test_pairing_frames_with_identical_timestamps_is_distributed_across_tasks(
    spark, tmp_path
):
    job = FramePairStream(spark, str(tmp_path))
    frames = [
        (1, seq, f"can/0x00{1 + (seq < 5)}", 0, 7, encode_payload(data=[0] * 8))
        for seq in range(8005)
    ]
    job.absorb(table(spark, job.source, frames), 0)
    rows_per_file = [
        count
        for _, count in job.result().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 40_000 and max(rows_per_file) < 40_000 / 3


def test_backlog_can_be_processed_in_small_batches(spark, tmp_path):
    for write_id in range(3):
        table(spark, "point_writes", [write(write_id, 0)]).coalesce(1).write.parquet(
            f"{tmp_path}/landing/{write_id}"
        )
    job = LatestValuesStream(spark, f"{tmp_path}/job")
    job.start(f"{tmp_path}/landing", batch_bytes=1).awaitTermination()
    assert job.values.snapshot().batch_id == 2
    assert_same_rows(job.result().select("write_id"), [(2,)])


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_flattening_task_size_stays_bounded_as_batch_grows(
    spark, tmp_path, setting, broadcast_bytes
):
    setting(TASK_ROWS.key, 2000)
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    job = LeafIngestStream(spark, str(tmp_path))
    for batch_id, batch_size in enumerate((200, 1500)):
        job.absorb(
            table(
                spark,
                job.source,
                [(1, seq, "t", 0, 0, encode_payload(a=1)) for seq in range(batch_size)],
            ),
            batch_id,
        )
    files_df = job.leaves.read().select(F.input_file_name().alias("file"))
    rows_per_file = [count for _, count in files_df.groupBy("file").count().collect()]
    assert sum(rows_per_file) == 1500 and max(rows_per_file) <= 130
