"""CAN and serial bus reports: signal decoding, frame validation and engine usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.functions.columns import evaluate_once
from fleetloom.functions.frames import (
    FRAME_BYTES,
    additive_checksum,
    big_endian,
    clamp,
    load_pct,
    rpm,
)
from fleetloom.functions.times import MILLISECOND, floor_to
from fleetloom.operators.keyed import join_summary
from fleetloom.operators.series import MergeableAggregate
from fleetloom.operators.tags import tag_logs
from fleetloom.operators.topics import (
    CHANNEL_KEY,
    COMMAND_TOPIC,
    ENGINE_TOPIC,
    MESSAGE_COLUMNS,
    SERIAL_TOPIC_PREFIX,
    TICK_TOPIC,
    extract_can_frames,
    build_channel_series,
    has_topic_prefix,
    with_data_bytes,
)
from fleetloom.workspace import materialize

# Position of the flag byte in a node's frame, and its expected values on even and odd ticks.
FLAG_BYTE = 4
EVEN_FLAG = 0xAA
ODD_FLAG = 0x55


def decode_signals(messages: DataFrame, signals: DataFrame) -> DataFrame:
    """Decode each frame into one row per signal of its topic, with raw and clamped values."""
    start_byte = F.col("start_byte")
    byte_count = F.col("byte_count")
    valid_signals = signals.where(
        byte_count.between(1, FRAME_BYTES - 1)
        & start_byte.between(0, FRAME_BYTES - byte_count.cast("bigint"))
    )
    raw_value = big_endian(F.col("word"), start_byte, byte_count)
    clamped_value = clamp(raw_value, F.col("min_value"), F.col("max_value"))
    return (
        extract_can_frames(messages)
        .join(valid_signals, "topic")
        .select(
            "log_id",
            "seq",
            "signal_name",
            "publish_time_ns",
            raw_value.alias("raw_value"),
            clamped_value.alias("clamped_value"),
            (raw_value != clamped_value).alias("clamped"),
        )
    )


def verify_checksums(messages: DataFrame) -> DataFrame:
    """Return each serial message's command, sent and computed checksums, and status (ok, mismatch or malformed)."""
    data = F.col("data")
    sent = F.col("sent_checksum")
    computed = F.col("computed_checksum")
    frames = (
        with_data_bytes(messages.where(has_topic_prefix(SERIAL_TOPIC_PREFIX)))
        .withColumn("data", F.when(F.array_size(data) >= 2, data))
        .select(
            "log_id",
            "seq",
            F.get(data, 0).cast("int").alias("command"),
            F.element_at(data, -1).cast("int").alias("sent_checksum"),
            additive_checksum(data).cast("int").alias("computed_checksum"),
        )
    )
    status = (
        F.when(sent == computed, "ok")
        .when(sent != computed, "mismatch")
        .otherwise("malformed")
    )
    return frames.distinct().select(
        "log_id", "seq", status.alias("status"), "command", sent, computed
    )


def find_counter_faults(messages: DataFrame) -> DataFrame:
    """Find messages where the rolling CAN tick counter or serial command counter does not increment by one.

    A step of more than half the counter's range is classified as backward rather than as a gap.
    """
    data = F.col("data")
    is_tick_topic = F.col("topic") == TICK_TOPIC
    tick = F.when(
        F.array_size(data) == FRAME_BYTES, 256 * F.get(data, 0) + F.get(data, 1)
    )
    command = F.when(F.array_size(data) >= 2, F.get(data, 0))
    parsed = with_data_bytes(
        messages.where(F.col("topic").isin(TICK_TOPIC, COMMAND_TOPIC))
    )
    counters = evaluate_once(
        parsed, counter=F.when(is_tick_topic, tick).otherwise(command).cast("int")
    )

    modulus = F.when(is_tick_topic, 65536).otherwise(256)
    step = F.pmod(F.col("counter") - F.col("previous_counter"), modulus)
    fault_kind = (
        F.when(step == 0, "repeat")
        .when(2 * step <= modulus, "gap")
        .otherwise("backward")
    )
    return (
        build_channel_series(
            counters.select(*MESSAGE_COLUMNS, "counter").dropna().distinct()
        )
        .with_previous("counter")
        .where(step != 1)
        .select(*MESSAGE_COLUMNS, "previous_counter", "counter")
        .withColumns(
            {
                "kind": fault_kind,
                "lost": F.when(fault_kind == "gap", step - 1).otherwise(0),
            }
        )
    )


def check_toggle_flags(messages: DataFrame) -> DataFrame:
    """Count frames per log and CAN node by whether their flag byte matches the parity of the bus tick."""
    join_keys = ["log_id", "publish_time_ns"]
    word = F.col("word")
    ticks = (
        extract_can_frames(messages, TICK_TOPIC)
        .groupBy(*join_keys)
        .agg(F.max_by(big_endian(word, 1), "seq").alias("tick"))
    )
    flag = big_endian(word, FLAG_BYTE)
    tick = F.col("tick")
    status = (
        F.when(~flag.isin(EVEN_FLAG, ODD_FLAG), "invalid")
        .when(tick.isNull(), "unpaired")
        .when((flag == EVEN_FLAG) == (tick % 2 == 0), "correct")
        .otherwise("wrong")
    )
    node_frames = extract_can_frames(
        messages.where(~F.col("topic").isin(TICK_TOPIC, ENGINE_TOPIC))
    )
    return (
        join_summary(node_frames, ticks, join_keys, "left")
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.count("*").alias("frames"),
            *(
                F.count_if(status == name).alias(name)
                for name in ("invalid", "unpaired", "correct", "wrong")
            ),
        )
    )


def profile_bytes(messages: DataFrame) -> DataFrame:
    """Profile each byte position per CAN topic: range, entropy, varying bits and number of changes between frames."""
    byte_no = F.col("byte_no")
    value = F.col("value")
    frame_count = F.col("frames")
    current_byte, previous_byte = (
        big_endian(F.col(name), byte_no).cast("int")
        for name in ("word", "previous_word")
    )
    histogram = (
        build_channel_series(extract_can_frames(messages))
        .with_previous("word")
        .withColumn("byte_no", F.explode(F.lit(list(range(FRAME_BYTES)))))
        .groupBy("topic", "byte_no", current_byte.alias("value"))
        .agg(
            F.count("*").alias("frames"),
            F.count_if(current_byte != previous_byte).alias("changes"),
        )
    )
    share = F.col("share")
    return (
        histogram.withColumn(
            "share",
            frame_count
            / F.sum(frame_count).over(Window.partitionBy("topic", "byte_no")),
        )
        .groupBy("topic", "byte_no")
        .agg(
            F.sum(frame_count).alias("frames"),
            F.count("*").cast("int").alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min_by(value, F.struct(-frame_count, value)).alias("top_value"),
            F.sum(share * F.log2(1 / share)).alias("entropy_bits"),
            F.bit_or(value).bitwiseXOR(F.bit_and(value)).alias("varying_bits"),
            F.sum("changes").alias("changes"),
        )
    )


def find_high_rpm_episodes(
    messages: DataFrame, start_rpm: int = 5000, end_rpm: int = 4800
) -> DataFrame:
    """Find episodes that start when engine speed reaches `start_rpm` and end when it falls below `end_rpm`."""
    engine_rpm = rpm(F.col("word"))
    # Hysteresis: frames between the two thresholds are null here and forward-filled with the previous state.
    is_high_rpm = F.when(engine_rpm >= start_rpm, True).when(
        engine_rpm < end_rpm, False
    )
    return (
        build_channel_series(
            materialize(extract_can_frames(messages, ENGINE_TOPIC), "frames")
        )
        .holding("high", is_high_rpm)
        .where(F.col("high").isNotNull())
        .runs(
            "high",
            end_ns=MergeableAggregate(F.max, F.col("publish_time_ns")),
            peak_rpm=MergeableAggregate(F.max, engine_rpm),
        )
        .where("high")
        .select(
            "log_id",
            F.col("first.seq").alias("start_seq"),
            F.col("first.publish_time_ns").alias("start_ns"),
            "end_ns",
            F.col("length").alias("frames"),
            "peak_rpm",
            F.col("next").isNull().alias("unfinished"),
        )
    )


def build_duty_map(
    messages: DataFrame,
    log_files: DataFrame,
    rpm_step: int = 500,
    load_step: int = 10,
    max_dwell_ns: int = 100 * MILLISECOND,
) -> DataFrame:
    """Compute each vehicle's dwell time per engine speed and load band.

    A frame's dwell time runs until the next frame, capped at `max_dwell_ns` to limit the effect of dropouts.
    """
    word = F.col("word")
    frames = build_channel_series(
        extract_can_frames(messages, ENGINE_TOPIC)
    ).neighbours(
        lambda window: {"next_ns": F.lead("publish_time_ns").over(window)}, after=1
    )
    dwell_ns = F.least(
        F.zeroifnull(F.col("next_ns") - F.col("publish_time_ns")), F.lit(max_dwell_ns)
    )
    per_log = frames.groupBy(
        "log_id",
        floor_to(rpm(word), rpm_step).alias("rpm_band"),
        floor_to(F.least(load_pct(word), F.lit(100)), load_step).alias("load_band"),
    ).agg(F.count("*").alias("frames"), F.sum(dwell_ns).alias("dwell_ns"))
    return (
        tag_logs(per_log, log_files)
        .groupBy("vehicle", "rpm_band", "load_band")
        .agg(F.sum("frames").alias("frames"), F.sum("dwell_ns").alias("dwell_ns"))
        .withColumn(
            "share",
            F.try_divide(
                "dwell_ns", F.sum("dwell_ns").over(Window.partitionBy("vehicle"))
            ),
        )
    )
