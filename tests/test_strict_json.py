"""Tests for strict JSON parsing. The malformed documents are synthetic."""

from pyspark.sql.functions import col

from tests.support.awkward import INVALID_JSON_OBJECTS
from tests.support.tables import assert_rows_equal, create_df
from tidemill.functions.strict_json import parse_object


def test_parses_only_single_complete_object_matching_schema(spark):
    valid_cases = {
        " {} \n": (None, None),
        '{"items": ['
        + '{"id": "a:1"},' * 50_000
        + "{}]}": (None, [("a:1",)] * 50_000 + [(None,)]),
        '{"name": null, "items": [null, {}], "unknown": [1, {"id": 2}]}': (
            None,
            [None, (None,)],
        ),
        r'{"name": "\"id\": 5", "items": [{"id": "5"}]}': ('"id": 5', [("5",)]),
    }
    invalid_cases = [
        '{"name": 5}',
        '{"name" :\n true}',
        '{"name": {}}',
        '{"items": [{"id": ["a"]}]}',
        r'{"\u006eame": 5}',
    ]
    invalid_cases += [
        '{"items": {}}',
        '{"items": ""}',
        '{"items": ["a"]}',
        '{"items": [[]]}',
        '{"name": "raw\ttab"}',
    ]
    invalid_cases += ['{},"more":1', "{},{}", '{"name": "a:b", "items": [{"id" : 1}]}']
    expected = valid_cases | dict.fromkeys(INVALID_JSON_OBJECTS + invalid_cases)
    json_df = create_df(spark, [(text,) for text in expected], "text string")
    parsed_col = parse_object(
        col("text"), "name string, items array<struct<id: string>>"
    )
    assert_rows_equal(json_df.select("text", parsed_col), expected.items())
