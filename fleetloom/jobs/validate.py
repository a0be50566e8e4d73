"""Validate payloads against the JSON schemas declared by their channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.json_schema import validate_json
from fleetloom.workspace import collect_at_most, save

MAX_SCHEMAS = 10_000
ACCEPTED_VERDICTS = ("valid", "no_schema")


def with_validation_result(
    messages: DataFrame, channels: DataFrame, schemas: DataFrame
) -> DataFrame:
    """Deduplicate messages and add a `verdict` column with the first matching validation result.

    In order of precedence: unreadable, no_schema, missing_key, wrong_type, wrong_length, out_of_range, valid.
    """
    schema_map = dict(
        collect_at_most(
            schemas.select("schema_id", "schema_json"), MAX_SCHEMAS, "payload schemas"
        )
    )
    joined = messages.distinct().join(
        channels.select("log_id", "topic", "schema_id"), ["log_id", "topic"], "left"
    )
    return joined.select(
        *messages.columns,
        validate_json(F.col("payload"), F.col("schema_id"), schema_map).alias(
            "verdict"
        ),
    )


def validate_payloads(
    messages: DataFrame, channels: DataFrame, schemas: DataFrame, output_path: str
) -> DataFrame:
    """Write messages, unchanged apart from `verdict`, to two partitions in a single pass and return both.

    The partitions are `outcome=accepted` and `outcome=quarantined` under the new directory `output_path`.
    """
    outcome = F.when(F.col("verdict").isin(*ACCEPTED_VERDICTS), "accepted").otherwise(
        "quarantined"
    )
    return save(
        with_validation_result(messages, channels, schemas).withColumn(
            "outcome", outcome
        ),
        output_path,
        "outcome",
    )
