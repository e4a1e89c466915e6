"""Tests for strict JSON object parsing, using synthetic malformed input."""

import json
import random

from platerank.functions.json_text import parse_object
from platerank.scoring.staging import stage_events
from platerank.search.responses import parse_responses, get_results_with_id
from platerank.sources.schemas import EVENTS, RESPONSES
from tests.support import make_event, make_df, make_response, collect_sorted_rows


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_parses_string_iff_it_is_a_valid_json_object(spark):
    rng = random.Random(1)
    fragments = [
        *"{}[],1 ",
        "{}",
        '{"a":4}',
        '"x":',
        '],"x":[1',
        '],"found":[',
        '{"_seal":1}',
        "]}",
    ]
    texts = {"".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(20_000)}
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    valid_df = df.filter(parse_object("text", {"a": "string"}).isNotNull())
    assert {text for (text,) in valid_df.collect()} == set(filter(is_object, texts))


def test_cdc_image_with_trailing_data_has_null_rating(spark):
    events = make_df(
        spark,
        EVENTS,
        [{**make_event("1", "a", None), "new_value": '{"rating":4}],"x":[1'}],
    )
    assert stage_events(events).first().new_rating is None


def test_body_with_trailing_data_is_malformed_and_string_results_are_skipped(spark):
    responses = [
        make_response(1, 0, 0, body='{"places":[{"id":"x"}]}],"y":[1'),
        make_response(2, 0, 0, ['{"id": "quoted"}', {"id": 'real: "one"'}]),
    ]
    parsed_df = parse_responses(make_df(spark, RESPONSES, responses))
    assert collect_sorted_rows(parsed_df, "response_id", "reason") == [
        (1, "malformed"),
        (2, None),
    ]
    assert collect_sorted_rows(get_results_with_id(parsed_df), "pos", "place_id") == [
        (1, 'real: "one"')
    ]
