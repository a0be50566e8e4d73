"""Strict JSON parsing and typed accessors built on Spark's VARIANT type.

A payload is *valid* if it is well-formed UTF-8 and standard JSON with an object at its root. An
*integer* is a number with no fraction or exponent that fits in 64 bits; any other number is a
*double*. Strings and booleans are never coerced to numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.columns import evaluate_once
from fleetloom.session import configure

MEMBERS_TYPE = "map<string,variant>"

# Each scalar is stored in the column that matches its JSON type.
VALUE_COLUMNS = {
    "value_int": "bigint",
    "value_double": "double",
    "value_bool": "boolean",
    "value_text": "string",
}
VALUE_TYPES = {
    "value_int": "integer",
    "value_double": "double",
    "value_bool": "boolean",
    "value_text": "string",
}


def utf8_text(payload: Column) -> Column:
    """Cast a binary or string column to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def with_json(
    df: DataFrame, payload: Column, output_col: str, data_type: str = "variant"
) -> DataFrame:
    """Parse `payload` into `output_col`, which is null unless the entire payload is JSON of `data_type`.

    Spark's parser stops after the first value and would accept `{"a": 1} junk`. To detect trailing
    content, the payload is wrapped in an array with its own hash appended as a sentinel. The
    sentinel parses as the second element only if nothing comes between it and the first value.
    """
    configure(df.sparkSession)
    sentinel = F.xxhash64("_text")
    wrapped = F.concat(
        F.lit("["), "_text", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed_df = df.withColumn("_text", utf8_text(payload)).withColumn(
        "_sealed", F.try_parse_json(wrapped)
    )
    sentinel_matches = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    value = F.when(sentinel_matches, F.try_variant_get("_sealed", "$[0]", data_type))
    return evaluate_once(parsed_df, **{output_col: value}).drop("_text", "_sealed")


def with_members(df: DataFrame, payload: Column) -> DataFrame:
    """Add a `members` map of the payload's top-level keys and values, or null if the payload is invalid."""
    return with_json(df, payload, "members", MEMBERS_TYPE)


def get_member(key: str) -> Column:
    """Look up `key` in the map column added by `with_members`."""
    return F.col("members")[key]


def is_nested(value: Column) -> Column:
    """Check whether a variant is an array or an object."""
    return (
        value.try_cast("array<variant>").isNotNull()
        | value.try_cast(MEMBERS_TYPE).isNotNull()
    )


def as_number(value: Column) -> Column:
    is_numeric = F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_numeric, value.try_cast("double"))


def as_integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integers(value: Column) -> Column:
    """Extract an integer array from a variant, preserving null elements. Any other type returns null."""
    return F.when(
        F.schema_of_variant(value) == "ARRAY<BIGINT>", value.try_cast("array<bigint>")
    )


def with_integer_list(df: DataFrame, payload: Column, key: str) -> DataFrame:
    """Add a column named `key` by applying `as_integers` to that member of a valid payload.

    Most payloads contain only that member. These use `from_json`, which is equally strict here and much faster.
    """
    text = payload.cast("string")
    prefix = f'{{"{key}":'
    has_single_member = (F.locate('"', text, len(prefix)) == 0) & (
        F.locate("}", text) == F.length(text)
    )
    fast_path_text = F.when(text.startswith(prefix) & has_single_member, text)
    options = {"columnNameOfCorruptRecord": "_fault", "allowSingleQuotes": "false"}
    fast_path_df = df.withColumn(
        "_direct",
        F.from_json(fast_path_text, f"{key} array<bigint>, _fault string", options),
    )
    fast_path_values = F.when(F.col("_direct._fault").isNull(), F.col("_direct")[key])
    parsed_df = with_members(fast_path_df, F.when(fast_path_values.isNull(), payload))
    return parsed_df.withColumn(
        key, F.coalesce(fast_path_values, as_integers(get_member(key)))
    ).drop("_direct", "members")


def has_no_scalars(value: Column) -> Column:
    """Check whether an object or array contains no non-null scalar values at any depth."""
    return value.cast("string").rlike(
        r'(?s)\A(?:"(?:[^"\\]++|\\.)*+":|null|[{}\[\],])*+\z'
    )


def value_type() -> Column:
    """Return the JSON type of the scalar in a row's value columns, or null for a JSON null."""
    return F.coalesce(
        *(
            F.when(F.col(column).isNotNull(), type_name)
            for column, type_name in VALUE_TYPES.items()
        )
    )
