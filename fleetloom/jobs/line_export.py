"""Export stored points as text batches small enough for a time-series server's write endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.columns import evaluate_once, is_finite
from fleetloom.functions.point_lines import format_field, format_point_line
from fleetloom.functions.times import SECOND, floor_div
from fleetloom.operators.series import BlockedSeries
from fleetloom.store.cells import POINT_KEY
from fleetloom.workspace import materialize

LINES_PER_BATCH = 5_000

# A measurement covers the whole fleet, so it uses much shorter time blocks than a single channel does.
_BLOCK_NS = 10 * SECOND


def order_for_export(points: DataFrame) -> BlockedSeries:
    """Order each measurement's points by time and vehicle, splitting skewed blocks (e.g. from a stuck clock)."""
    blocks = BlockedSeries.by_width(
        points, ["measurement"], ["time_ns"], _BLOCK_NS
    ).with_crowded_blocks_split()
    return BlockedSeries(blocks.rows, blocks.keys, ["time_ns", "vehicle"])


def build_point_lines(
    cells: DataFrame, lines_per_batch: int = LINES_PER_BATCH
) -> DataFrame:
    """Return one `line` per point, with a `batch_no` that increases with time within each measurement.

    The format does not support NaN or infinity; such cells fall back to their text value or are dropped.
    """
    finite = F.when(is_finite(F.col("value_double")), F.col("value_double"))
    values = (F.col("value_int"), finite, F.col("value_bool"), F.col("value_text"))
    fields = F.sort_array(F.collect_list(F.struct("field_name", "text")))["text"]
    formatted = evaluate_once(
        cells, text=format_field(F.col("field_name"), *values)
    ).dropna(subset="text")
    points = materialize(
        formatted.groupBy(*POINT_KEY).agg(fields.alias("fields")), "points"
    )
    return (
        order_for_export(points)
        .numbered("line_no")
        .rows.select(
            "measurement",
            "vehicle",
            "time_ns",
            floor_div(F.col("line_no") - 1, lines_per_batch).alias("batch_no"),
            F.size("fields").alias("field_count"),
            format_point_line(
                *map(F.col, ("measurement", "vehicle", "fields", "time_ns"))
            ).alias("line"),
        )
    )


def export_lines(
    cells: DataFrame, output_path: str, lines_per_batch: int = LINES_PER_BATCH
) -> DataFrame:
    """Write one UTF-8 file per measurement and batch under the new directory `output_path` and return the lines."""
    lines = materialize(build_point_lines(cells, lines_per_batch), "lines")
    batch_key = ("measurement", "batch_no")
    sorted_lines = lines.repartition(*batch_key).sortWithinPartitions(
        *batch_key, "time_ns", "vehicle"
    )
    sorted_lines.select(*batch_key, "line").write.partitionBy(*batch_key).text(
        output_path
    )
    return lines
