"""Load topic logs incrementally with schema evolution, widening column types instead of rejecting new values."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom import files
from fleetloom.jobs.wide_load import load_wide_files
from fleetloom.operators.flatten import (
    first_of_each_form,
    leaf_census,
    widest_type,
    with_leaves,
)
from fleetloom.operators.tags import tag_logs
from fleetloom.operators.wide import string_array_literal
from fleetloom.operators.wide_schema import WideSchema
from fleetloom.store.cells import cell_as_double
from fleetloom.store.database import Database
from fleetloom.store.measurements import MAX_FIELDS
from fleetloom.store.table import VersionedTable
from fleetloom.store.wide_output import write_wide_files
from fleetloom.workspace import collect_at_most, materialize, new_scratch_path

_COLUMN_KEY = ["measurement", "column_name"]
_TYPE_HISTORY_SCHEMA = (
    "measurement string, column_name string, value_type string, log_id bigint"
)


def convert_losslessly(
    messages: DataFrame,
    output_path: str,
    log_files: DataFrame | None = None,
    measurement: str | None = None,
) -> DataFrame:
    """Write topic messages to the new directory `output_path` as wide files with types that fit every value.

    Each measurement is written with its own schema. A column is integer, double or boolean if only that type occurs,
    double if it mixes integers and doubles, and string otherwise. Returns the first log_id per measurement,
    column_name and value_type.
    """
    tagged = tag_logs(messages, log_files, measurement=measurement).drop("vehicle")
    samples = first_of_each_form(tagged, "measurement")
    profile = tag_logs(
        leaf_census(with_leaves(samples)), log_files, measurement=measurement
    )
    history = materialize(
        profile.groupBy(*_COLUMN_KEY, "value_type").agg(
            F.min("log_id").alias("log_id")
        ),
        "sightings",
    )
    column_type = F.when(
        F.count("value_type") > 0, widest_type(F.collect_set("value_type"))
    )
    columns = defaultdict(dict)
    for table, name, dtype in collect_at_most(
        history.groupBy(*_COLUMN_KEY).agg(column_type), MAX_FIELDS, "columns"
    ):
        columns[table] |= {name: dtype} if dtype else {}

    schemas = [
        WideSchema(dict(sorted(types.items())), spell_out=True)
        for types in columns.values()
    ]
    schema_index = (
        F.array_position(string_array_literal(list(columns)), F.col("measurement")) - 1
    )
    write_wide_files(
        tagged,
        schemas,
        output_path,
        f"{output_path.rstrip('/')}-rejected",
        schema_index,
    )
    return history.dropna(subset="value_type")


class EvolvingMeasurements:
    """Manages the wide measurements in `database`, tracking the log in which each column first had each type."""

    def __init__(self, database: Database):
        self.database = database
        self.sightings = VersionedTable(
            database.spark, f"{database.path}/column_history", _TYPE_HISTORY_SCHEMA
        )

    def load(
        self,
        messages: DataFrame,
        log_files: DataFrame | None = None,
        measurement: str | None = None,
        vehicle: str | None = None,
    ) -> None:
        """Convert a batch of topic messages and upsert it into the database. An interrupted run is safe to retry."""
        spark = self.database.spark
        staging_dir = new_scratch_path(self.database.spark, "wide")
        history = convert_losslessly(
            messages, f"{staging_dir}/rows", log_files, measurement
        )
        files.remove_at_exit(spark, staging_dir)
        load_wide_files(
            spark, f"{staging_dir}/rows", self.database, measurement, vehicle, log_files
        )
        self.sightings.append(history)

    def describe(self) -> DataFrame:
        """Return the stored type, first and last-widening log ids, and statistics per measurement and leaf column."""
        types = self.database.wide.field_types()
        type_data = [
            [key[0] for key in types],
            [key[1] for key in types],
            [*types.values()],
        ]
        stored_types = pa.table(
            [pa.array(values, pa.string()) for values in type_data],
            [*_COLUMN_KEY, "column_type"],
        )
        stored_types = self.database.spark.createDataFrame(stored_types).replace(
            "bigint", "integer", "column_type"
        )

        running_type = widest_type(
            F.collect_set("value_type").over(
                Window.partitionBy(*_COLUMN_KEY).orderBy("log_id")
            )
        )
        final_type_log_id = F.min(
            F.when(F.col("type_by_then") == F.col("column_type"), F.col("log_id"))
        )
        history = (
            self.sightings.read()
            .withColumn("type_by_then", running_type)
            .join(stored_types, _COLUMN_KEY)
        )
        history = history.groupBy(*_COLUMN_KEY, "column_type").agg(
            F.min("log_id").alias("first_log_id"),
            F.nullif(final_type_log_id, F.min("log_id")).alias("widened_log_id"),
        )
        value = cell_as_double()
        is_numeric = F.col("column_type").isin("integer", "double")
        metrics = {
            "min_value": F.min(value),
            "max_value": F.max(value),
            "abs_sum": F.sum(F.abs(value)),
        }
        stats = self.database.wide.cells().groupBy(
            "measurement", F.col("field_name").alias("column_name")
        )
        stats = stats.agg(
            F.count("*").alias("filled"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        return history.join(stats, _COLUMN_KEY).withColumns(
            {name: F.when(is_numeric, F.col(name)) for name in metrics}
        )
