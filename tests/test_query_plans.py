"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from fleetloom.operators.keyed import join_summary
from fleetloom.operators.tags import tag_logs
from fleetloom.plans import buses, flights, sensors, topics
from fleetloom.sources.tables import read_table
from fleetloom.store.cells import CELL_SCHEMA, merge_points, flight_messages_to_points
from tests.helpers import assert_same_rows


@pytest.fixture
def executed_plan(spark, rough_dir, capsys, setting):
    def explain(query) -> str:
        result_df = query(spark, rough_dir)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    setting("spark.sql.maxMetadataStringLength", 1000)
    return explain


@pytest.mark.parametrize(
    "query", [sensors.sensor_ema, sensors.sensor_spikes, buses.can_byte_profile]
)
def test_topic_filter_is_pushed_down_and_payloads_are_parsed_once_and_never_shuffled(
    executed_plan, query
):
    plan = executed_plan(query)
    assert re.search(r"PushedFilters: \[.*StringStartsWith\(topic", plan)
    assert plan.count("FileScan") == plan.count("parseJson") == 1
    assert not re.search(r"Aggregate.*payload", plan)


@pytest.mark.parametrize(
    "query",
    [flights.strict_time_repair, topics.topic_cadence, topics.out_of_order_report],
)
def test_timing_queries_avoid_json_columns_and_python_udfs(executed_plan, query):
    assert not re.search("payload|fields_json|Python|Arrow", executed_plan(query))


def test_time_repair_orders_messages_only_within_blocks(executed_plan):
    windows = re.findall(
        r"windowspecdefinition\(([^()]*)", executed_plan(flights.strict_time_repair)
    )
    seq_windows = [window for window in windows if "seq#" in window]
    assert seq_windows and all(window.startswith("_block") for window in seq_windows)


def test_flight_load_repairs_time_once_and_explodes_fields_after_last_shuffle(
    executed_plan,
):
    def build_merged_cells(spark, data_dir):
        empty_cells_df = spark.createDataFrame([], CELL_SCHEMA).limit(0)
        return merge_points(
            empty_cells_df,
            flight_messages_to_points(read_table(spark, data_dir, "flight_messages")),
        )

    after_explode, _, before_explode = executed_plan(build_merged_cells).partition(
        "Generate"
    )
    assert "Exchange" not in after_explode
    assert (
        len(re.findall(r"FileScan.*fields_json", before_explode))
        == before_explode.count("ArrowEvalPython")
        == 1
    )
    assert before_explode.count("Exchange") <= 4


def test_skew_join_splits_hot_log_when_other_side_cannot_be_broadcast(
    spark, executed_plan, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    messages_df = spark.range(0, 90_000, 1, 4).selectExpr(
        "if(id % 9 = 0, id, 0) AS log_id", "id AS seq"
    )
    log_files_df = spark.range(1000).selectExpr(
        "id AS log_id", "string(id) AS vehicle", "'' AS measurement"
    )
    assert "skew=true" in executed_plan(
        lambda *_: tag_logs(messages_df, log_files_df).distinct()
    )
    counts_df = messages_df.groupBy("log_id").count()
    assert "skew=true" in executed_plan(
        lambda *_: join_summary(messages_df, counts_df, ["log_id"])
    )


def test_merge_ranks_writes_before_explode_and_keeps_latest_value_per_field(
    spark, executed_plan
):
    def make_write(log_id: int, write_no: int, field_names: str) -> tuple:
        return (
            0,
            "m",
            None,
            log_id,
            write_no,
            [(name, i, None, None, None) for i, name in enumerate(field_names)],
        )

    field_schema = "path string, value_int bigint, value_double double, value_bool boolean, value_text string"
    point_schema = "time_ns bigint, measurement string, vehicle string, log_id bigint, write_no bigint"
    writes = [make_write(1, 9, "abcd"), make_write(2, 0, "bee"), make_write(1, 3, "a")]
    points_df = spark.createDataFrame(
        writes, f"{point_schema}, fields array<struct<{field_schema}>>"
    )
    existing_log_ids = {"c": 5, "d": None, "f": None}
    existing_cells = [
        ("m", None, 0, name, 7, None, None, None, log_id, 99)
        for name, log_id in existing_log_ids.items()
    ]
    merged_df = merge_points(
        spark.createDataFrame(existing_cells, CELL_SCHEMA), points_df
    )
    expected = [
        ("a", 0, 1, 9),
        ("b", 0, 2, 0),
        ("c", 7, 5, 99),
        ("d", 3, 1, 9),
        ("e", 2, 2, 0),
        ("f", 7, None, 99),
    ]
    assert_same_rows(
        merged_df.select("field_name", "value_int", "log_id", "write_no"), expected
    )
    assert "Sort" not in executed_plan(lambda *_: merged_df).partition("Generate")[0]
