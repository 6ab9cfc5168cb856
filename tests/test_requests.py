import json
import random
import re
from decimal import Decimal

import pytest

from cohortwatch.operators.requests import (
    REQUEST_DEFAULTS,
    REQUEST_FIELDS,
    validate_requests,
)
from cohortwatch.plans import serving
from cohortwatch.queries import scoring
from cohortwatch.sources.artifacts import deployed_release
from cohortwatch.sources.storage import MissingInputError
from tests.helpers import (
    make_dataframe,
    request_body,
    make_request_rows,
    read_table_rows,
    write_tables,
)

VALUE_COLUMNS = [key.lower() for key in REQUEST_FIELDS]


def convert_field(value, field_type):
    """Convert a value to its field type per the request validation rules, or return None if it is invalid."""
    if field_type is str:
        return value if isinstance(value, str) else None
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
    ):
        value = Decimal(value)
    if not isinstance(value, int | float | Decimal):
        return None
    if field_type is float:
        return float(value)
    return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None


def expected_row(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(body, parse_constant=reject_constant, parse_float=Decimal)
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return ("body", *[None] * len(REQUEST_FIELDS))
    values = {
        key: convert_field((REQUEST_DEFAULTS | payload).get(key), field_type)
        for key, field_type in REQUEST_FIELDS.items()
    }
    error = ",".join(key for key, value in values.items() if value is None)
    return (error, *[None] * len(values)) if error else (None, *values.values())


def assert_validation_matches_reference(spark, bodies):
    validated = validate_requests(
        make_dataframe(spark, "scoring_requests", make_request_rows(bodies))
    )
    for body, row in zip(
        bodies,
        validated.orderBy("request_id").select("error", *VALUE_COLUMNS).collect(),
        strict=True,
    ):
        assert tuple(row) == expected_row(body), body


def test_validation_matches_reference_for_all_value_and_field_types(spark):
    values = """
        4 4.0 -0.0 2.5 1e2 1e30 1e999 -1e999 9223372036854775807 9223372036854775808 -9223372036854775808
        true false null "4" "4.0" "2.5" "+4e0" "9223372036854775807" "4d" "true" "null" "null:" ":4" "NaN"
        "Infinity" "\\"Infinity\\"" "" "\\u00e9\\"\\\\" [] [4] [null] {} {"a":1,"a":null}
        9007199254740993.5 "9007199254740993.5" 9007199254740993.0 4.0000000000000000001 "4.0000000000000000001"
        1e-400 "1e-400" 0e999 "0.0e-999" 1200e-2 1200e-3 1.25e2 1.25e1 "12." ".5e1" 9223372036854775807.0
        -9.223372036854775808e18 9.223372036854775808e18 [1.5] 01.5 1.e2 1.5.5 1.5:1
    """.split()
    assert_validation_matches_reference(
        spark,
        [
            request_body(f'"{key}" : {value}')
            for key in ("Age", "Region", "Year")
            for value in values
        ],
    )


def test_json_wrapper_injection_is_rejected_as_malformed(spark):
    # Synthetic injection attempts targeting the JSON wrapper's end sentinel.
    suffixes = [
        ',{"end":""}]}',
        ',{"end":""}',
        '],"items":[{}',
        "}",
        "]",
        ",",
        " null",
        request_body(),
    ]
    assert_validation_matches_reference(
        spark, [request_body() + suffix for suffix in suffixes]
    )
    assert_validation_matches_reference(
        spark,
        [request_body("null:1"), request_body('"a":"\\null'), request_body('"end":1')],
    )


def test_validation_handles_escaped_keys_and_long_strings(spark):
    long_note = json.dumps('a "quoted" line\n' * 20_000)
    bodies = [
        request_body('"\\u0041ge":3'),
        request_body(f'"Note":{long_note}'),
        f"\n {request_body()}\t",
    ]
    assert_validation_matches_reference(spark, [*bodies, bodies[1][:-5]])


def test_validation_matches_reference_for_fuzzed_bodies(spark):
    # Synthetic requests, each with one or two random mutations.
    rng = random.Random(11)
    tokens = [*"\"\\{}[],:'0.-e \t", "", "null", "true", '"Year":', "/**/"]
    bodies = []
    for _ in range(4000):
        body = request_body(Month="4", Caller={"Age": None, "Tags": ["a", 2.5]})
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset] + rng.choice(tokens) + body[offset + rng.randint(0, 3) :]
            )
        bodies.append(body)
    assert_validation_matches_reference(spark, bodies)


def test_invalid_requests_are_quarantined_with_their_body(spark, small_data, tmp_path):
    bodies = [request_body(), "{", request_body(Age=None, Month=0.5)]
    requests = make_dataframe(spark, "scoring_requests", make_request_rows(bodies))
    for stored in (
        serving.store_validated(requests, f"{tmp_path}/validated"),
        serving.publish_responses(
            requests, deployed_release(spark, small_data), f"{tmp_path}/answers"
        ),
    ):
        quarantine = serving.quarantined_requests(stored).select(
            "request_id", "request_body", "error"
        )
        assert sorted(quarantine.collect()) == [
            (1, "{", "body"),
            (2, bodies[2], "Age,Month"),
        ]
        assert stored.count() == 3


def test_scoring_raises_on_incomplete_or_inconsistent_model(
    spark, small_data, tmp_path
):
    features, trees = (
        read_table_rows(small_data, name)
        for name in ("served_features", "served_trees")
    )
    data_dir = write_tables(
        tmp_path,
        scoring_requests=make_request_rows([request_body()]),
        served_features=features,
    )
    with pytest.raises(MissingInputError, match="served_trees"):
        scoring.score_requests(spark, data_dir)

    without_year = [row for row in features if row["feature_name"] != "year"]
    with pytest.raises(MissingInputError, match="lacks year"):
        scoring.score_requests(
            spark,
            write_tables(tmp_path, served_features=without_year, served_trees=trees),
        )

    with_weight = [
        *features,
        {"feature_name": "weight", "slot": 14, "center": 0.0, "spread": 1.0},
    ]
    with pytest.raises(ValueError, match="names weight"):
        scoring.align_request_features(
            spark, write_tables(tmp_path, served_features=with_weight)
        )
