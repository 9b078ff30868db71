"""Tests for payload normalization and encoding. All edge-case strings are synthetic test data."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from setwarden.functions import params, payloads
from setwarden.model import ADD, FAILED_CHANGE_ERROR, INVALID_PARAMETERS_ERROR, REPLACE
from setwarden.operators import intake
from tests.helpers import assert_rows_equal, create_df, make_request

NORMALIZED_PAYLOAD_CASES = {
    "A\r\nb\rC\n": ["a", "b", "c"],
    " a \n\tA\t": ["a"],
    "": [""],
    "a\n\nb": ["", "a", "b"],
    "\na": ["", "a"],
    "a\n\n": ["a"],
    "a\n \n": ["", "a"],
    "\x00a\x1f": ["a"],
    "\xa0a": ["\xa0a"],
    "a,b": ["a,b"],
    "%41\nA": ["A", "a"],
    "%20a": [" a"],
    "a%0Ab": ["a\nb"],
    "a+b\na%20b": ["a b", "a b"],
    "%2520": ["%20"],
    "%C3%89\n%FF": ["É", "\ufffd"],
    "ΟΔΟΣ\nΣ": ["οδος", "σ"],
    "a\u2028b\x85c": ["a\u2028b\x85c"],
}
REJECTED_PAYLOAD_CASES = {
    None: INVALID_PARAMETERS_ERROR,
    "\r\n\n": INVALID_PARAMETERS_ERROR,
    "ok\n100%": FAILED_CHANGE_ERROR,
    "%+1": FAILED_CHANGE_ERROR,
    "%4\n1": FAILED_CHANGE_ERROR,
}


@pytest.fixture(scope="module")
def checked(spark):
    rows = [
        make_request(seq, ADD, payload)
        for seq, payload in enumerate(
            [*NORMALIZED_PAYLOAD_CASES, *REJECTED_PAYLOAD_CASES]
        )
    ]
    return {
        row.payload: row
        for row in intake.check_requests(create_df(spark, "requests", rows)).collect()
    }


@pytest.mark.parametrize("payload", NORMALIZED_PAYLOAD_CASES, ids=ascii)
def test_payload_is_parsed_into_normalized_values(checked, payload):
    assert sorted(checked[payload]["values"]) == NORMALIZED_PAYLOAD_CASES[payload]


@pytest.mark.parametrize("payload", REJECTED_PAYLOAD_CASES, ids=ascii)
def test_rejected_payload_has_error_id_and_null_values(checked, payload):
    assert (checked[payload].error_id, checked[payload]["values"]) == (
        REJECTED_PAYLOAD_CASES[payload],
        None,
    )


def test_large_payload_is_normalized_without_truncation(spark):
    payload = "\r\n".join(f" Site+{i} " for i in range(100_000)) + "\n" * 100_000
    validated_df = intake.check_requests(
        create_df(spark, "requests", [make_request(1, REPLACE, payload)])
    )
    assert_rows_equal(
        validated_df.select(F.size("values"), F.array_max("values")),
        [(100_000, "site 99999")],
    )


def test_parse_bucket_id_accepts_only_decimal_64_bit_integers(spark):
    valid_ids = {
        "7": 7,
        "+7": 7,
        "007": 7,
        "-0": 0,
        str(-(2**63)): -(2**63),
        "0" * 40 + "1": 1,
    }
    invalid_ids = [
        "",
        " 7",
        "7\n",
        "7.0",
        "1e3",
        "7L",
        "0x7",
        "+",
        "\u0667",
        str(2**63),
        None,
    ]
    requests_df = create_df(
        spark,
        "requests",
        [make_request(1, ADD, "a", raw_id) for raw_id in [*valid_ids, *invalid_ids]],
    )
    parsed_df = requests_df.select(
        F.col("params")["bucket_id"], params.parse_bucket_id(F.col("params"))
    )
    assert_rows_equal(
        parsed_df, [*valid_ids.items(), *((raw_id, None) for raw_id in invalid_ids)]
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text() | st.text("aAΣİ %+\r\n\t\x0041"), min_size=40, max_size=80))
def test_values_round_trip_through_encoding_and_normalization(spark, values):
    values_df = create_df(spark, "value STRING", [(value,) for value in values])
    normalized_df = values_df.select(
        payloads.values(payloads.encode_line(F.col("value")))
    )
    assert_rows_equal(normalized_df, [([value],) for value in values])
