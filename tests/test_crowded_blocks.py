"""Query results are unchanged when the input is treated as large and skewed blocks are split further."""

import pytest

from fleetloom.plans.catalog import get_named_queries
from fleetloom.plans.statements import load_sql_statements
from fleetloom.session import BLOCK_MILLIS, TASK_ROWS
from tests.helpers import assert_same_rows, duckdb_over

TIME_BLOCKED_QUERIES = [
    "parameter_history",
    "sensor_ema",
    "sensor_geotag",
    "sensor_spikes",
    "stuck_sensor_runs",
    "topic_cadence",
]


@pytest.mark.parametrize("name", TIME_BLOCKED_QUERIES)
def test_splitting_skewed_blocks_preserves_results(spark, rough_dir, setting, name):
    setting(BLOCK_MILLIS.key, BLOCK_MILLIS.default)
    setting(TASK_ROWS.key, 32)
    expected = duckdb_over(rough_dir).sql(load_sql_statements()[name]).fetchall()
    assert_same_rows(get_named_queries()[name](spark, rough_dir), expected)
