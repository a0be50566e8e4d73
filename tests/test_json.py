"""JSON flattening and typed access match Python's JSON decoder. The malformed inputs are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetloom.functions.json_leaves import leaves_of
from fleetloom.functions.json_schema import validate_json
from fleetloom.functions.json_values import (
    as_number,
    get_member,
    with_integer_list,
    with_members,
)
from tests.brute_force import is_number, parse_json_object
from tests.helpers import assert_same_rows, collect_rows
from tests.rough_tables import INVALID_PAYLOADS, EDGE_CASE_PAYLOADS

keys = st.sampled_from(["a", "b", "a/b", "a[0]", "7", "", 'e"1', "\\", "ü"])
scalars = (
    st.none()
    | st.booleans()
    | st.integers(-(2**65), 2**65)
    | st.floats()
    | st.text('1e-"\\ {é', max_size=5)
)
values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(keys, inner, max_size=3),
)


@st.composite
def texts(draw) -> bytes:
    """Generate an encoded JSON object, sometimes corrupted by inserting or deleting bytes."""
    text = json.dumps(
        draw(st.dictionaries(keys, values, max_size=4)),
        ensure_ascii=draw(st.booleans()),
    ).encode()
    offset = draw(st.integers(0, len(text)))
    delete_count = draw(st.sampled_from([0, 0, 1, 99]))
    inserted_bytes = draw(
        st.sampled_from([b""] * 6 + [bytes([byte]) for byte in b'0e.-"\\\xe9, '])
    )
    return text[:offset] + inserted_bytes + text[offset + delete_count :]


def expected_leaves(text: bytes | None) -> dict | None:
    def flatten(node: object, path: str):
        if isinstance(node, dict):
            for key, child in node.items():
                yield from flatten(child, f"{path}/{key}")
        elif isinstance(node, list):
            for index, child in enumerate(node):
                yield from flatten(child, f"{path}[{index}]")
        else:
            yield path[1:], [
                node if type(node) is value_type else None
                for value_type in (int, float, bool, str)
            ]

    document = parse_json_object(text)
    return None if document is None else dict(flatten(document, ""))


def extract_leaf_dicts(batch: pa.Array) -> list[dict | None]:
    return [
        (
            None
            if leaves is None
            else {leaf.pop("path"): list(leaf.values()) for leaf in leaves}
        )
        for leaves in leaves_of(batch).to_pylist()
    ]


@given(st.lists(st.none() | texts(), min_size=1, max_size=6))
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_flattening_matches_decoder_on_generated_batches(batch):
    assert extract_leaf_dicts(pa.array([b'{"skipped": 1}', *batch]).slice(1)) == list(
        map(expected_leaves, batch)
    )


def test_flattening_matches_decoder_on_edge_cases():
    extreme_payloads = [
        '{"huge": 1e400, "tiny": -1e-400}',
        '{"long": 1' + "0" * 400 + "}",
        '{"a":' * 300 + "1" + "}" * 300,
    ]
    batch = [
        text and text.encode()
        for text in EDGE_CASE_PAYLOADS + INVALID_PAYLOADS + extreme_payloads
    ]
    assert extract_leaf_dicts(pa.array(batch, pa.binary())) == list(
        map(expected_leaves, batch)
    )


def test_unpaired_surrogate_is_replaced():
    assert extract_leaf_dicts(pa.array([rb'{"\ud800": "a\ud800"}'])) == [
        {"?": [None, None, None, "a?"]}
    ]


def test_typed_access_is_as_strict_as_the_decoder(spark):
    def build_expected_row(text: str | None) -> tuple:
        document = parse_json_object(text)
        number, items = ((document or {}).get(key) for key in ("value_raw", "data"))
        item_types = set(map(type, items)) if isinstance(items, list) else set()
        integers = items if item_types - {type(None)} == {int} else None
        return (
            text,
            document is not None,
            float(number) if is_number(number) else None,
            integers,
        )

    cases = (
        EDGE_CASE_PAYLOADS
        + INVALID_PAYLOADS
        + ['{"data": [1, 9223372036854775808]}', '{"data": [1e0]}', '{"data":[1],}']
    )
    cases += [
        "{\"data\": [1], 'more': 2}",
        '{"data": [1 2]}',
        '{"data": [[1]]}',
        '{"data": [NaN]}',
    ]
    df = with_integer_list(
        spark.createDataFrame([(text,) for text in cases], "text string"),
        F.col("text"),
        "data",
    )
    parsed_columns = (
        F.col("members").isNotNull(),
        as_number(get_member("value_raw")),
        "data",
    )
    assert_same_rows(
        with_members(df, F.col("text")).select("text", *parsed_columns),
        map(build_expected_row, cases),
    )


@pytest.mark.parametrize(
    ("schema", "verdicts"),
    [
        ({"properties": {"a": False}}, {"{}": "valid", '{"a": null}': "wrong_type"}),
        (
            {"properties": {"a": {"items": [{"type": "string"}]}}},
            {'{"a": ["x", 1]}': "valid", '{"a": [1]}': "wrong_type"},
        ),
        (
            {"required": "a", "minimum": "1", "properties": 5, "type": "nonsense"},
            {"{}": "valid"},
        ),
        (
            {"properties": {"a": {"maximum": 10**30}}},
            {'{"a": 1e29}': "valid", '{"a": 1e31}': "out_of_range"},
        ),
    ],
)
def test_validation_handles_unusual_schemas(spark, schema, verdicts):
    df = spark.createDataFrame([(text,) for text in verdicts], "text string")
    assert (
        dict(
            collect_rows(
                df.select(
                    "text",
                    validate_json(F.col("text"), F.lit(1), {1: json.dumps(schema)}),
                )
            )
        )
        == verdicts
    )
