"""Extract all scalar values from JSON documents whose keys are not known in advance."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetloom.functions.json_shapes import Shapes

LEAF_TYPE = pa.struct(
    {
        "path": pa.string(),
        "value_int": pa.int64(),
        "value_double": pa.float64(),
        "value_bool": pa.bool_(),
        "value_text": pa.string(),
    }
)
_LEAF_TEMPLATE_TYPE = pa.struct(
    {
        "path": pa.string(),
        "number_no": pa.int64(),
        "flag": pa.bool_(),
        "text": pa.string(),
    }
)


def extract_leaves(payload: Column) -> Column:
    """Flatten all scalars and nulls into structs of `path` and the value columns. Invalid payloads return null.

    Paths join keys with slashes and append `[i]` for array elements. For duplicate paths, the last value is kept.
    """
    return F.arrow_udf(leaves_of, from_arrow_type(pa.list_(LEAF_TYPE)))(
        payload.cast("binary")
    )


def extract_top_level_scalars(payload: Column, except_key: str) -> Column:
    """Like `extract_leaves`, but return only top-level numbers, booleans and strings, excluding `except_key`."""

    def select_scalars(document: dict) -> dict:
        return {
            key: value
            for key, value in document.items()
            if isinstance(value, int | str) and key != except_key
        }

    def extract_scalars(texts: pa.Array) -> pa.Array:
        return _extract(texts, select_scalars)

    return F.arrow_udf(extract_scalars, from_arrow_type(pa.list_(LEAF_TYPE)))(
        payload.cast("binary")
    )


def leaves_of(texts: pa.Array) -> pa.Array:
    """Like `extract_leaves`, but operate directly on an Arrow batch."""
    return _extract(texts, _flatten_by_path)


def _flatten_by_path(document: dict) -> dict:
    leaves = {}
    # Traverse in reverse document order, so setdefault keeps the last value of a duplicate path.
    stack = list(document.items())
    while stack:
        path, node = stack.pop()
        if isinstance(node, dict):
            stack += ((f"{path}/{key}", child) for key, child in node.items())
        elif isinstance(node, list):
            stack += ((f"{path}[{index}]", child) for index, child in enumerate(node))
        else:
            leaves.setdefault(path, node)
    return leaves


def _extract(texts: pa.Array, selector: Callable[[dict], dict]) -> pa.Array:
    """Build templates for the selected values once per shape, then fill in each row's numbers."""
    shapes = Shapes(texts)
    templates = [
        None if document is None else _build_leaf_templates(selector(document))
        for document in shapes.documents
    ]
    row_templates = pa.array(templates, pa.list_(_LEAF_TEMPLATE_TYPE)).take(
        shapes.shape_no
    )
    paths, relative_indices, booleans, strings = row_templates.flatten().flatten()
    number_indices = pc.add(
        relative_indices,
        shapes.first_number[pc.list_parent_indices(row_templates).to_numpy()],
    )
    columns = [
        paths,
        shapes.integers.take(number_indices),
        shapes.doubles.take(number_indices),
        booleans,
        strings,
    ]
    leaves = pa.StructArray.from_arrays(columns, type=LEAF_TYPE)
    return pa.ListArray.from_arrays(
        row_templates.offsets, leaves, mask=row_templates.is_null()
    )


def _build_leaf_templates(values: dict) -> list[tuple]:
    def value_if_type(expected_type: type, value: object) -> object:
        if type(value) is not expected_type:
            return None
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return value.encode(errors="replace") if expected_type is str else value

    return [
        (value_if_type(str, path), *(value_if_type(t, value) for t in (int, bool, str)))
        for path, value in values.items()
    ]
