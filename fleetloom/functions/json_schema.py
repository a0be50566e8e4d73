"""Validate JSON documents against JSON Schemas.

The supported keywords are type, required, properties, items, minimum, maximum, minItems and
maxItems; keywords with malformed values are ignored. Non-numeric checks run once per shape and
schema. They also produce a rule for each number, and those rules are vectorized over the batch.
"""

import json
import math
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions.json_shapes import Shapes, reject_constant


class ValidationResult(IntEnum):
    """Outcome of validating a document. If several apply, the lowest value takes precedence."""

    UNREADABLE = 0
    NO_SCHEMA = 1
    MISSING_KEY = 2
    WRONG_TYPE = 3
    WRONG_LENGTH = 4
    OUT_OF_RANGE = 5
    VALID = 6


class _NumberRule(NamedTuple):
    """Constraints on one number in a shape. Integers have separate bounds because doubles lose precision above 2^53."""

    number_no: int
    integer_only: bool
    low: float
    high: float
    integer_low: int
    integer_high: int


_NUMBER_RULE_TYPE = pa.struct(
    zip(
        _NumberRule._fields,
        [pa.int64(), pa.bool_(), pa.float64(), pa.float64(), pa.int64(), pa.int64()],
    )
)
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
}


def validate_json(
    payload: Column, schema_id: Column, schemas: dict[int, str]
) -> Column:
    """Validate `payload` against the schema for `schema_id` and return the lowercase `ValidationResult` name."""
    parsed_schemas = {
        key: schema
        for key, text in schemas.items()
        if (schema := _parse_schema(text)) is not None
    }

    def validate_batch(texts: pa.Array, schema_ids: pa.Array) -> pa.Array:
        schema_indices = pc.index_in(
            schema_ids, pa.array(list(parsed_schemas), schema_ids.type)
        ).fill_null(len(parsed_schemas))
        results = _validate_shapes(
            Shapes(texts), schema_indices.to_numpy(), [*parsed_schemas.values(), None]
        )
        return pa.array([result.name.lower() for result in ValidationResult]).take(
            results
        )

    return F.arrow_udf(validate_batch, "string")(payload.cast("binary"), schema_id)


def _parse_schema(text: str) -> dict | None:
    try:
        schema = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return schema if isinstance(schema, dict) else None


def _validate_shapes(
    shapes: Shapes, schema_indices: np.ndarray, schemas: list[dict | None]
) -> np.ndarray:
    pair_keys, pair_indices = np.unique(
        shapes.shape_no.astype(np.int64) * len(schemas) + schema_indices,
        return_inverse=True,
    )
    structural_results, pair_rules = [], []
    for shape_index, schema_index in zip(*np.divmod(pair_keys, len(schemas))):
        if shapes.documents[shape_index] is None or schemas[schema_index] is None:
            findings = [
                (
                    ValidationResult.UNREADABLE
                    if shapes.documents[shape_index] is None
                    else ValidationResult.NO_SCHEMA
                )
            ]
        else:
            findings = list(
                _validate_node(shapes.documents[shape_index], schemas[schema_index])
            )
        structural_results.append(
            min(
                (item for item in findings if isinstance(item, ValidationResult)),
                default=ValidationResult.VALID,
            )
        )
        pair_rules.append([item for item in findings if isinstance(item, _NumberRule)])

    row_rules = pa.array(pair_rules, pa.list_(_NUMBER_RULE_TYPE)).take(pair_indices)
    row_indices = pc.list_parent_indices(row_rules).to_numpy()
    rules = _NumberRule(*row_rules.flatten().flatten())
    number_indices = pc.add(rules.number_no, shapes.first_number[row_indices])
    integers = shapes.integers.take(number_indices)
    doubles = shapes.doubles.take(number_indices)
    violations = {
        ValidationResult.WRONG_TYPE: pc.and_(rules.integer_only, integers.is_null()),
        ValidationResult.OUT_OF_RANGE: pc.coalesce(
            pc.or_(
                pc.less(integers, rules.integer_low),
                pc.greater(integers, rules.integer_high),
            ),
            pc.or_(pc.less(doubles, rules.low), pc.greater(doubles, rules.high)),
        ),
    }
    results = np.array(structural_results)[pair_indices]
    for result, mask in violations.items():
        np.minimum.at(results, row_indices[mask.to_numpy(zero_copy_only=False)], result)
    return results


def _validate_node(
    node: object, schema: object
) -> Iterator[ValidationResult | _NumberRule]:
    """Recursively yield validation errors and numeric rules for a node in a shape."""
    if schema is False:
        yield ValidationResult.WRONG_TYPE
    if not isinstance(schema, dict):
        return

    def get_keyword(keyword: str, default: object, *extra_types: type):
        return (
            schema[keyword]
            if type(schema.get(keyword)) in (type(default), *extra_types)
            else default
        )

    declared_types = get_keyword("type", [schema.get("type")])
    allowed_types = [
        name for name in (*_TYPE_NAMES.values(), "number") if name in declared_types
    ]
    if (
        allowed_types
        and _TYPE_NAMES[type(node)] not in allowed_types
        and not (type(node) is int and "number" in allowed_types)
    ):
        yield ValidationResult.WRONG_TYPE

    if type(node) is int:
        bounds = get_keyword("minimum", -math.inf, int), get_keyword(
            "maximum", math.inf, int
        )
        yield _number_rule(
            node, bool(allowed_types) and "number" not in allowed_types, *bounds
        )
    elif isinstance(node, list):
        if (
            not get_keyword("minItems", 0, float)
            <= len(node)
            <= get_keyword("maxItems", math.inf, int)
        ):
            yield ValidationResult.WRONG_LENGTH
        for item, item_schema in zip(
            node, get_keyword("items", [schema.get("items")] * len(node))
        ):
            yield from _validate_node(item, item_schema)
    elif isinstance(node, dict):
        if any(
            isinstance(key, str) and key not in node
            for key in get_keyword("required", [])
        ):
            yield ValidationResult.MISSING_KEY
        for key, child in node.items():
            yield from _validate_node(child, get_keyword("properties", {}).get(key))


def _number_rule(
    number_index: int, integer_only: bool, low: float, high: float
) -> _NumberRule:
    clamped_low = max(low, -(2**63))
    clamped_high = min(high, 2**63 - 1)
    integer_bounds = (
        (math.ceil(clamped_low), math.floor(clamped_high))
        if clamped_low <= clamped_high
        else (1, 0)
    )
    return _NumberRule(
        number_index, integer_only, float(str(low)), float(str(high)), *integer_bounds
    )
