"""Test column expressions on hand-picked values. Malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array_max, array_min, concat_ws, lit

from curbline.datasets import build_string_schema
from curbline.functions import (
    addresses,
    casts,
    clock,
    geo,
    json_text,
    keys,
    tariffs,
    text,
)
from curbline.operators.frames import create_small_df

pytestmark = pytest.mark.usefixtures("either_settings")


@pytest.fixture(params=["default_settings", "other_settings"])
def either_settings(request):
    if request.param == "other_settings":
        request.getfixturevalue("other_settings")


@pytest.fixture
def check(spark):
    """Assert that a column function maps each string to its expected value, and null to ``null_result``."""

    def check(column_fn, expected, null_result=None):
        expected = expected | {None: null_result}
        input_df = create_small_df(
            spark, [[value] for value in expected], "value string"
        ).repartition(1)
        assert dict(input_df.select("value", column_fn("value")).collect()) == expected

    return check


def test_to_timestamp_parses_iso_without_timezone_shift(check):
    invalid = [
        "",
        "N/A",
        "00/00/0000",
        "2023-02-30",
        "0000-01-01",
        "2023-03-12T24:00:00",
    ]
    valid = {
        " 2023-03-12 ": datetime(2023, 3, 12),
        "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-03-12 02:30:00.25": datetime(2023, 3, 12, 2, 30, 0, 250_000),
    }
    check(casts.to_timestamp, valid | dict.fromkeys(invalid))


def test_to_int_parses_only_valid_integers(check):
    invalid = ["21.0", "2147483648", "N/A", "", "21\n"]
    check(casts.to_int, {" 21 ": 21, "021": 21, "-3": -3} | dict.fromkeys(invalid))


def test_to_money_rounds_half_up(check):
    valid = {
        "68.005": Decimal("68.01"),
        "-0.005": Decimal("-0.01"),
        " 57": Decimal("57.00"),
    }
    check(casts.to_money, valid | dict.fromkeys(["$57", "123456789", "99999999.995"]))


def test_to_double_parses_only_finite_numbers(check):
    check(
        casts.to_double,
        {"+40.310": 40.31} | dict.fromkeys(["NaN", "Infinity", "1d", "9" * 400]),
    )


def test_trim_or_default_trims_only_spaces(check):
    expected = {" a ": "a", "  ": "none", "": "none", "a\t": "a\t"}
    check(
        lambda value: text.trim_or_default(value, "none"), expected, null_result="none"
    )


def test_squeezed_upper_collapses_spaces_and_uppercases(check):
    check(text.squeezed_upper, {" 10  ñor   st ": "10 ÑOR ST", "  ": None})


def test_hhmm_is_padded_before_non_digits_are_stripped(check):
    def parse_time(value):
        return clock.time_from_parts(
            *clock.split_hhmm(clock.normalize_hhmm(clock.pad_hhmm(value)))
        )

    expected = {
        "5": "00:05:00",
        "9:30": "09:30:00",
        "12:30": "01:23:00",
        "123045": "12:30:00",
    }
    check(
        parse_time,
        expected | {"": "00:00:00", "N/A": "00:00:00", "2400": None, "1260": None},
    )


def test_expiry_month_parses_yyyymm(check):
    invalid = ["202513", "202500", "000001", "0", "2025012", " 20251"]
    check(clock.expiry_month, {"202512": date(2025, 12, 1)} | dict.fromkeys(invalid))


def test_twelve_hour_timestamps_convert_to_iso(check):
    valid = {
        "2023 Mar 09 02:53:49 PM": "2023-03-09T14:53:49.000",
        "2023 MAR 12 02:30:00 am": "2023-03-12T02:30:00.000",
        "2024 feb 29 12:00:00 AM": "2024-02-29T00:00:00.000",
        "2023 Dec 31 12:59:59 PM": "2023-12-31T12:59:59.000",
    }
    invalid = [
        "2023 Feb 30 09:15:00 AM",
        "2023 Foo 01 09:15:00 AM",
        "2023 Mar 09 13:00:00 PM",
        "2023 Mar 09 01:00:60 PM",
        "00/00/0000",
    ]
    check(clock.twelve_hour_to_iso, valid | dict.fromkeys(invalid))


def test_local_to_utc_uses_offset_before_dst_transition(check):
    def to_utc(value):
        local_ts = casts.to_timestamp(value)
        return clock.local_to_utc(
            clock.date_of(local_ts), clock.time_of_day(local_ts), "America/Denver"
        )

    expected = {
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 9, 30),
        "2023-03-12 03:00:00": datetime(2023, 3, 12, 9),
        "2022-11-06 01:30:00": datetime(2022, 11, 6, 7, 30),
    }
    check(to_utc, expected)


def test_seconds_between_ignores_dst_transitions(check):
    start = casts.to_timestamp(lit("2023-03-12 01:00:00"))
    expected = {
        "2023-03-12 02:30:00.000001": 5400.000001,
        "2023-03-13 01:00:00": 86400.0,
    }
    check(
        lambda value: clock.seconds_between(start, casts.to_timestamp(value)), expected
    )


def test_run_ids_round_trip(check):
    run_id = clock.make_run_id(datetime(2023, 3, 12, 2, 30, 5))
    expected = {run_id: "20230312_023005", "20230230_000000": None, "2023-03-12": None}
    check(lambda value: clock.format_as_run_id(clock.run_time(value)), expected)


def test_coordinates_are_serialized_with_eight_decimals(check):
    expected = {
        "0": "0.00000000",
        "-0.000000004": "0.00000000",
        "0.00000001": "0.00000001",
        "40.123456785": "40.12345679",
        "-107.123456785": "-107.12345679",
        "123456789012": "123456789012.00000000",
    }

    def serialize_coordinate(value):
        return keys.serialize_key(geo.round_coordinate(casts.to_double(value)))

    check(serialize_coordinate, expected, null_result="\x1e")


def test_surrogate_keys_are_stable(check):
    def build_vehicle_key(make):
        state, expiry, body, color = map(lit, ("CA", "202512", "BODY F", "COLOR 1"))
        return keys.surrogate_key(state, expiry, make, body, color)

    check(build_vehicle_key, {}, null_result="a1f47466da3409e9d998b52e886be2ba")


def test_surrogate_keys_and_fingerprints_distinguish_similar_rows(spark):
    similar_rows = [
        (None, "A"),
        ("A", None),
        ("", "A"),
        ("A", ""),
        ("AB", ""),
        ("A", "B"),
        (None, None),
    ]
    df = create_small_df(spark, similar_rows, "a string, b string")
    for digest in (keys.surrogate_key("a", "b"), *keys.fingerprint("a", "b").values()):
        assert df.select(digest).distinct().count() == len(similar_rows)


def test_record_fields_requires_exactly_one_json_object(check):
    malformed = [
        '{"a": "1"',
        '{"a": 1} x',
        '{"a": 1}{}',
        "{},{}",
        '[{"a": 1}]',
        "{'a': 1}",
        "null",
    ]
    expected = {
        " {} ": {},
        '{"a": "\\u00e9 ", "A": null, "b": 7}': {"a": "é ", "A": None, "b": "7"},
        '{"a": {"x": [1, "2"]}}': {"a": '{"x":[1,"2"]}'},
    }
    check(json_text.record_fields, expected | dict.fromkeys(malformed))


def test_json_parsers_reject_input_that_escapes_wrapper_array(check):
    array_fragments = [
        '{"a":"1"},' + suffix for suffix in ('{"b":"2"}]', "null]", '{"end":"0"}', "[1")
    ]
    check(json_text.record_fields, dict.fromkeys(array_fragments))
    check(
        lambda value: json_text.parse_record_struct(value, build_string_schema("a")),
        dict.fromkeys(array_fragments),
    )


def test_record_fields_preserves_unquoted_number_formatting(check):
    expected = {
        '{"a": 68.50, "b": {"x": 1.5}}': {"a": "68.50", "b": '{"x":1.5}'},
        '{"a":0.00001}': {"a": "0.00001"},
        '{"a": "say \\"n\\": 1.50, twice"}': {"a": 'say "n": 1.50, twice'},
    }
    check(json_text.record_fields, expected)


def test_extracts_numbers_from_variants(check):
    invalid = [
        '{"x": "N/A"}',
        '{"X": 1}',
        '{"x": true}',
        '{"x": 1',
        '{"x": 1} more',
        "",
    ]
    valid = {
        '{"x": "40.31"}': 40.31,
        '{"x": 0.00000001}': 1e-8,
        '{"y": 1, "x": 5E-4}': 0.0005,
    }
    invalid += [
        '{"x":"1"},"y":3',
        '{"x": 1}}]',
        '{"x": 1}]',
        '{"x": 1},2',
        '{"x": 1, "x": 2',
    ]
    valid |= {
        '{"n": 1, "x": "2", "n": {}}': 2.0,
        '{"n": {"a": 1, "a": 2}, "x": 3.5}': 3.5,
    }

    def extract_number(value):
        return json_text.get_variant_number(json_text.to_variant(value), "$.x")

    check(extract_number, valid | dict.fromkeys(invalid))


def test_parses_hourly_rates_and_daily_caps(check):
    def parse_tariff(value):
        rates = tariffs.parse_hourly_rates(value)
        return concat_ws(
            " ", array_min(rates), array_max(rates), tariffs.day_cap(value)
        )

    expected = {
        "$3.00/H - $12/DAY": "3.00 3.00 12.00",
        "$1 - $4.505": "1.00 4.51",
        "$12.50/day": "12.50",
        "$123456789012 - $1": "1.00 1.00",
        " free ": "0.00 0.00",
        "$ 2": "",
    }
    check(parse_tariff, expected, null_result="")


def test_parses_time_limits_as_minutes(check):
    invalid = ["N/A", "HR", "1234567MIN", "1.5HR"]
    check(tariffs.limit_minutes, {"30MIN": 30, " 2 h r": 120} | dict.fromkeys(invalid))


def test_address_parsing_keeps_full_normalized_street_name(check):
    def parse_address(value):
        return concat_ws(
            "|",
            *addresses.extract_first_address(
                addresses.normalize_address_tokens(value)
            ).values(),
        )

    expected = {
        "1964  ñorkranav street ": "1964|NORKRANAV ST",
        "12B North Elm Blvd. (rear)": "12|N ELM BL",
        "10 ST MARY MARKET PLZ, by the gate\nsee photo": "10|ST MARY MARKET PLZ",
        "lot B; 200 N AVENUE 50": "200|N AV 50",
        "7 BROADWAY": "7|BROADWAY",
        " REAR": "",
    }
    check(parse_address, expected, null_result="")
