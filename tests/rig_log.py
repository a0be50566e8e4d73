"""A synthetic, fault-free test rig log: ten CAN nodes at 100 Hz, 30 sensors at 10 Hz, a serial line at 5 Hz."""

from pyspark.sql import DataFrame, SparkSession

RIG_LOG_SQL = """
    SELECT 1L AS log_id, tick * 41 + channel AS seq,
           CASE WHEN channel < 10 THEN printf('can/0x%03X', channel + 1)
                WHEN channel < 40 THEN 'sensor/sensor' || (channel - 9)
                ELSE 'rs232/0x41' END AS topic,
           1772409600003000001 + tick * 10000000 AS log_time_ns,
           1772409600000000001 + tick * 10000000 AS publish_time_ns,
           CAST(CASE WHEN channel < 10
                     THEN to_json(named_struct('data', transform(sequence(1, 8), n -> tick div (n + channel) % 256)))
                     WHEN channel < 40
                     THEN to_json(named_struct('value_raw', 90 * sin(tick / channel), 'value_filtered', cos(tick)))
                     ELSE to_json(named_struct('id', 65, 'data', array_repeat(tick div 20 % 256, 6)))
                END AS BINARY) AS payload
    FROM (SELECT id AS tick, explode(sequence(0, 40)) AS channel FROM range(:ticks))
    WHERE channel < 10 OR (channel < 40 AND tick % 10 = 0) OR tick % 20 = 0
"""


def generate_rig_log(spark: SparkSession, ticks: int) -> DataFrame:
    return spark.sql(RIG_LOG_SQL, {"ticks": ticks})
