"""Compare read_json with Python's json module on synthetic documents with type mismatches and syntax errors."""

import json
import random

import pytest

from tests.support import make_df
from wattgale.functions.json_text import NUMERIC_TEXT_TYPE, read_json

ITEM_SCHEMA = "STRUCT<x: DOUBLE, ys: ARRAY<DOUBLE>, tags: ARRAY<STRING>, inner: STRUCT<n: INT, label: STRING>>"
ITEM_SHAPE = {
    "x": float,
    "ys": [float],
    "tags": [str],
    "inner": {"n": int, "label": str},
}
SHAPES = {
    f"name STRING, items ARRAY<{ITEM_SCHEMA}>, by_key MAP<STRING, ARRAY<INT>>": {
        "name": str,
        "items": [ITEM_SHAPE],
        "by_key": ([int],),
    },
    f"ARRAY<{ITEM_SCHEMA}>": [ITEM_SHAPE],
}
MISMATCHED_VALUES = [
    None,
    7,
    2.5,
    "",
    "n/a",
    "7",
    "1.5",
    "NaN",
    "true",
    True,
    [],
    {},
    [[1]],
    {"x": "y"},
    "[]",
    "{}",
    "{oops",
]


def generate_value(shape, rng: random.Random):
    if rng.random() < 0.15:
        return rng.choice(MISMATCHED_VALUES)
    if rng.random() < 0.03:
        return json.dumps(generate_value(shape, rng))
    match shape:
        case dict():
            return {
                name: generate_value(field_shape, rng)
                for name, field_shape in shape.items()
            } | {"undeclared": [1, {}]}
        case list():
            return [generate_value(shape[0], rng) for _ in range(rng.randrange(4))]
        case tuple():
            return {
                key: generate_value(shape[0], rng) for key in "zyx"[: rng.randrange(4)]
            }
    return {str: 'a "b" é', float: rng.randrange(999) / 8, int: rng.randrange(9)}[shape]


def conform_to_shape(value, shape):
    match shape, value:
        case dict(), dict():
            return {
                name: conform_to_shape(value.get(name), field_shape)
                for name, field_shape in shape.items()
            }
        case list(), list():
            return [conform_to_shape(item, shape[0]) for item in value]
        case tuple(), dict():
            return [
                (key, conform_to_shape(item, shape[0])) for key, item in value.items()
            ]
    return (
        value if type(value) is shape or (shape, type(value)) == (float, int) else None
    )


@pytest.mark.parametrize(("schema", "shape"), SHAPES.items(), ids=["object", "list"])
def test_type_mismatch_nulls_one_value_and_syntax_error_nulls_whole_document(
    spark, schema, shape
):
    rng = random.Random(0)
    texts = [
        json.dumps(generate_value(shape, rng), indent=rng.choice([None, 1]))
        for _ in range(400)
    ]
    for text in texts[:200]:
        offset = rng.choice(
            [position for position, char in enumerate(f"{text}}}") if char in '{}[],:"']
        )
        texts.append(
            text[:offset]
            + rng.choice(["", "]", "}", ",", "],[", '},{"a":'])
            + text[offset + 1 :]
        )

    def parse_expected(text: str):
        try:
            return conform_to_shape(json.loads(text), shape)
        except ValueError:
            return None

    bodies_df = make_df(spark, "body STRING", [(text,) for text in texts])
    parsed_df = bodies_df.selectExpr("body", f"{read_json('body', schema)} AS read")
    for row in parsed_df.toArrow().to_pylist():
        assert row["read"] == parse_expected(row["body"]), row["body"]


def test_numeric_text_keeps_strings_and_formats_numbers_without_exponent(spark):
    expected = {
        '" 1,2"': " 1,2",
        "-7": "-7",
        "100.0": "100",
        "0.25": "0.25",
        "0.0000001": "0.0000001",
    }
    expected |= {
        "1e7": "10000000",
        "25E-5": "0.00025",
        "1e999": None,
        "true": None,
        "[1]": None,
        '{"a":1}': None,
    }
    df = make_df(spark, "body STRING", [(f'{{"n": [{", ".join(expected)}, null]}}',)])
    assert df.selectExpr(read_json("body", f"n ARRAY<{NUMERIC_TEXT_TYPE}>")).first()[
        0
    ].n == [*expected.values(), None]
