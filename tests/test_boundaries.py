"""Boundary tests for analytics and audits, using small inputs and hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from curbline.analytics import enforcement, occupancy, places, reports
from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, RUN_ID
from curbline.models.facts import fact_citation
from curbline.models.policies import build_policy_history
from curbline.models.star import build_gold_tables
from curbline.quality import audits
from curbline.quality.changes import find_changed_records
from curbline.quality.validation import split_citations
from tests.builders import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    make_raw_df,
    make_sensor_reading,
    rows,
    make_staged_df,
    make_typed_df,
)

ELM = {"spaceid": "A", "blockface": "ELM", "timelimit": "1HR"}


def make_ticket(ticket_number, issue_date=None, run=FIRST_RUN, **fields):
    return {
        "ticket_number": str(ticket_number),
        "issue_date": issue_date,
        RUN_ID: run,
    } | fields


def test_volume_baseline_starts_on_day_56_and_spike_must_exceed_twice_baseline(spark):
    start_date = date(2021, 1, 1)
    volumes = {7 * week + day: week + 2 for week in range(8) for day in (0, 1)}
    volumes |= {56: 11, 57: 12, 58: 9, 59: 10, -1: 5}
    records = [
        make_ticket(n, str(start_date + timedelta(offset)))
        for offset, count in volumes.items()
        for n in range(count)
    ]
    citations_df = make_typed_df(spark, CITATIONS, *records, *records)
    days = [
        row[1:]
        for row in rows(
            enforcement.compute_volume_trend(
                citations_df, (start_date, date(2022, 1, 1))
            )
        )
    ]
    assert (days[5][1], days[6][1]) == (None, 4 / 7)
    assert (days[363][2], days[364][2]) == (None, 2)
    baseline_and_spike = [
        (None, False),
        (5.5, False),
        (5.5, True),
        (0.0, False),
        (0.0, True),
    ]
    assert [day[3:] for day in days[55:60]] == baseline_and_spike


def test_reading_duration_is_capped_at_one_day_and_zero_for_last_reading(spark):
    readings_df = make_typed_df(
        spark,
        OCCUPANCY,
        make_sensor_reading("A", "2023-03-01T05:30:00", "OCCUPIED"),
        make_sensor_reading("A", "2023-03-01T05:30:00", "VACANT"),
        make_sensor_reading("A", "2023-03-03T05:59:59.5", "VACANT"),
        make_sensor_reading("A", "2023-03-03T06:20:00", "OCCUPIED"),
    )
    hourly_df = occupancy.compute_hourly_occupancy(
        readings_df, make_typed_df(spark, INVENTORY, ELM)
    )
    expected = [
        (hour, 3600.0, {5: 0.5, 6: 1200.0}.get(hour, 0.0)) for hour in range(24)
    ]
    assert rows(hourly_df, "hour", "occupied_seconds", "vacant_seconds") == expected


def test_overstays_count_stays_up_to_one_day_using_limit_in_effect_at_start(spark):
    start_times = "01T05:59:59 01T06:00:00 01T07:00:00 02T07:00:00 03T07:00:01 03T09:00:02".split()
    readings_df = make_typed_df(
        spark,
        OCCUPANCY,
        *(make_sensor_reading("A", f"2023-03-{t}", "OCCUPIED") for t in start_times),
    )
    inventory_df = make_typed_df(
        spark, INVENTORY, ELM, ELM | {"timelimit": "2 hr", RUN_ID: SECOND_RUN}
    )
    assert rows(occupancy.overstays(readings_df, inventory_df)) == [
        ("A", 3, 2, 23 * 3600 + 1.0)
    ]


def test_sensor_is_flagged_silent_only_after_more_than_48_hours(spark):
    readings_df = make_typed_df(
        spark,
        OCCUPANCY,
        make_sensor_reading("A", "2023-03-03", "VACANT"),
        make_sensor_reading("A", "2023-03-03", None),
        make_sensor_reading("A", "2023-03-02", "VACANT"),
        make_sensor_reading("A", "2023-03-01", "VACANT") | {RUN_ID: SECOND_RUN},
        make_sensor_reading("B", "2023-03-01", "vacant"),
        make_sensor_reading("C", "2023-02-28T23:59:59.9", "VACANT"),
    )
    health = rows(occupancy.compute_sensor_health(readings_df).drop("last_event"))
    assert health == [
        ("A", 3, 1, 1, 1, False),
        ("B", 1, 1, 0, 0, False),
        ("C", 1, 0, 0, 0, True),
    ]


def test_asof_join_matches_readings_up_to_one_day_old(spark):
    event_time = datetime(2023, 3, 1, 16)
    issue_times = {
        1: ("01", "859"),
        2: ("01", "900"),
        3: ("02", "900"),
        4: ("02", "901"),
    }
    tickets = (
        make_ticket(n, f"2023-03-{d}", issue_time=t, meter_id="A")
        for n, (d, t) in issue_times.items()
    )
    readings_df = make_typed_df(
        spark, OCCUPANCY, make_sensor_reading("A", event_time.isoformat(), "OCCUPIED")
    )
    joined_df = occupancy.join_sensor_state_asof(
        make_typed_df(spark, CITATIONS, *tickets), readings_df
    )
    ages = dict(rows(joined_df, "ticket_number", "age_seconds"))
    assert ages == {"1": None, "2": 0, "3": 86400, "4": None}


def test_policy_version_spans_missed_run_and_reverted_value_starts_new_version(spark):
    limits = {"1": "1HR", "3": "1HR", "4": None, "5": None, "6": "1HR"}
    records = [ELM | {"timelimit": limit, RUN_ID: run} for run, limit in limits.items()]
    history_df = build_policy_history(
        make_raw_df(spark, INVENTORY, *records, records[1] | {"timelimit": "2HR"})
    )
    assert rows(
        history_df, "version", "timelimit", "valid_from", "valid_to", "last_seen"
    ) == [
        (1, "1HR", "1", "4", "3"),
        (2, None, "4", "6", "5"),
        (3, "1HR", "6", None, "6"),
    ]


def test_change_detection_compares_distinct_values_per_column(spark):
    def make_snapshot(*versions):
        return make_raw_df(
            spark, CITATIONS, *(make_ticket(n, make=m, color=c) for n, m, c in versions)
        )

    old_df = make_snapshot(
        (1, "A", "X"), (1, "B", "Y"), (2, None, "X"), (3, "A", "X"), (4, "A", "X")
    )
    new_df = make_snapshot(
        (1, "A", "Y"), (1, "B", "X"), (2, "", "x"), *[(3, "A", "X")] * 2, (5, "A", "X")
    )
    expected = [
        ("2", "updated", "make,color"),
        ("4", "deleted", None),
        ("5", "inserted", None),
    ]
    assert rows(find_changed_records(CITATIONS, old_df, new_df)) == expected


def test_run_with_exactly_90_percent_of_keys_is_complete(spark):
    keys_by_run = {
        FIRST_RUN: [*range(10), 0],
        SECOND_RUN: range(2, 11),
        THIRD_RUN: range(8),
    }
    records = [
        make_ticket(key, run=run) for run, keys in keys_by_run.items() for key in keys
    ]
    raw_df = make_raw_df(spark, CITATIONS, *records, *[{RUN_ID: THIRD_RUN}] * 2)
    report = [
        row[2:] for row in rows(audits.check_run_completeness({CITATIONS: raw_df}))
    ]
    assert report == [(11, 1, 10, 10, False), (9, 0, 9, 1, False), (10, 1, 8, 0, True)]


def test_reporting_lag_counts_all_new_tickets_but_measures_only_valid_dates(spark):
    dates = [
        "2023-03-01",
        "2023-01-30",
        "2023-01-29",
        "2023-03-02",
        "2075-01-01",
        "N/A",
    ]
    citations_df = make_typed_df(
        spark, CITATIONS, *(make_ticket(*args) for args in enumerate(dates))
    )
    assert rows(audits.compute_reporting_lag(citations_df)) == [
        (FIRST_RUN, 6, 1, 61 / 3, 31)
    ]


def test_hourly_ticket_rates_ignore_tickets_dated_after_last_extract(spark):
    wednesdays = {
        "2023-02-22": None,
        "2023-03-01": "A",
        "2023-03-08": "A",
        "2075-01-02": None,
    }
    tickets = (
        make_ticket(1, day, meter_id=meter, issue_time="930")
        for day, meter in wednesdays.items()
    )
    tables = make_typed_df(spark, CITATIONS, *tickets), make_typed_df(
        spark, INVENTORY, ELM
    )
    assert rows(enforcement.compute_hourly_ticket_rates(*tables)) == [
        ("ELM", "Wed", 9, 1, 2, 0.5)
    ]


def test_plate_is_valid_through_end_of_expiry_month(spark):
    plate = {"rp_state_plate": "QD", "plate_expiry_date": "202301"}
    tickets = (
        make_ticket(1, day, **plate)
        for day in ("2023-01-31", "2023-02-01", "2023-04-30")
    )
    summary_df = enforcement.summarize_expired_plates(
        make_typed_df(spark, CITATIONS, *tickets)
    )
    assert rows(summary_df) == [("QD", 2023, 3, 2, 2 / 3, 2.0)]


def test_corrected_ticket_counts_for_both_codes_but_once_in_total(spark):
    codes = [(1, "B"), (1, "A"), (2, "B"), (3, "D"), (4, "C"), (4, "C")]
    tickets = (
        make_ticket(n, "2023-01-01", agency="7", violation_code=code)
        for n, code in codes
    )
    top_violations = rows(
        enforcement.rank_top_violations(make_typed_df(spark, CITATIONS, *tickets))
    )
    assert [row[2:] for row in top_violations] == [
        (1, "B", 2, 0.5),
        (2, "A", 1, 0.25),
        (3, "C", 1, 0.25),
    ]


def test_joining_tickets_and_readings_does_not_fan_out(spark):
    ticket_meters = [(1, "A"), (1, "B"), (2, "A"), (3, "Z")]
    citations_df = make_typed_df(
        spark,
        CITATIONS,
        *(make_ticket(number, meter_id=meter) for number, meter in ticket_meters),
    )
    states = [("A", "OCCUPIED"), ("A", "OCCUPIED"), ("B", "VACANT"), ("B", "UNKNOWN")]
    readings_df = make_typed_df(
        spark,
        OCCUPANCY,
        *(make_sensor_reading(space, None, state) for space, state in states),
    )
    inventory_df = make_typed_df(spark, INVENTORY, ELM, ELM | {"spaceid": "B"})
    blocks_df = enforcement.compute_block_enforcement_yield(
        citations_df, readings_df, inventory_df
    )
    assert rows(blocks_df) == [("ELM", 2, 2, 1.0, 2, 0.5)]


def test_referential_integrity_distinguishes_null_orphaned_and_ambiguous_keys(spark):
    meters = [None, "A", "A", "B", "Y", "Y", "Z"]
    tables = {
        CITATIONS: make_staged_df(
            spark, CITATIONS, *({"meter_id": meter} for meter in meters)
        ),
        INVENTORY: make_staged_df(
            spark, INVENTORY, ELM, ELM | {"timelimit": "2HR"}, {"spaceid": "B"}
        ),
        OCCUPANCY: make_staged_df(spark, OCCUPANCY),
    }
    audit = {
        row[:2]: row[2:]
        for row in rows(audits.check_referential_integrity(build_gold_tables(tables)))
    }
    assert audit["fact_citation", "meter_key"] == (7, 1, 3, 2, 2)
    assert audit["fact_citation", "location_key"] == (7, 0, 7, 1, 0)
    assert audit["fact_occupancy", "meter_key"] == (0, 0, 0, 0, 0)


def test_cast_failures_and_profiles_distinguish_null_from_blank(spark):
    agencies = [None, "", " ", "21.0", "21.0", " 21 ", " 21 "]
    raw_df = make_raw_df(spark, CITATIONS, *({"agency": agency} for agency in agencies))
    failures = rows(
        audits.find_cast_failures(CITATIONS, raw_df), "raw_value", "row_count"
    )
    assert failures == [("", 1), (" ", 1), ("21.0", 2)]
    assert rows(audits.column_profile(raw_df[["agency"]])) == [
        ("agency", 7, 1, 2, 4, 4, " 21 ", 2)
    ]


def test_reports_distinguish_null_groups_from_totals_and_tickets_from_fines(spark):
    sunday_ticket = make_ticket(
        1, "2023-01-01", issue_time="2359", agency="7", violation_code=" A "
    )
    vehicle_fields = {
        "rp_state_plate": "QD",
        "plate_expiry_date": "0",
        "fine_amount": "0.005",
    }
    unnumbered_ticket = vehicle_fields | {"fine_amount": "9", "make": "K"}
    tickets = [
        sunday_ticket | vehicle_fields,
        sunday_ticket | {"issue_time": "2400"},
        unnumbered_ticket,
    ]
    table_names = ["fact_citation", "dim_violation", "dim_vehicle"]
    tables = build_gold_tables(
        {CITATIONS: make_staged_df(spark, CITATIONS, *tickets)}, table_names
    )
    (fact_df, violations_df, vehicles_df), cent = tables.values(), Decimal("0.01")

    assert reports.top_makes(fact_df, vehicles_df).collect() == [(None, 1), ("K", 0)]
    assert reports.daily_volume(fact_df).collect() == [(date(2023, 1, 1), 2), (None, 0)]
    expected_by_code = [("UNKNOWN CODE", 0, 1, 9, 9.0), ("A", 2, 1, cent, 0.01)]
    assert reports.fine_totals(fact_df, violations_df).collect() == expected_by_code
    assert rows(reports.hour_by_weekday(fact_df)) == [(23, 0, 0, 0, 0, 0, 0, 1)]
    assert rows(
        reports.agency_and_violation_totals(fact_df, violations_df).filter(
            "code IS NULL"
        )
    ) == [
        ("agency", 7, None, 2, cent),
        ("agency", None, None, 0, 9),
        ("total", None, None, 2, 9 + cent),
    ]
    null_year_totals = rows(
        reports.calendar_totals(fact_df).filter("year IS NULL"), "level", "total_fines"
    )
    assert dict(null_year_totals) == {
        "day": 9,
        "month": 9,
        "year": 9,
        "total": 9 + cent,
    }


def test_spaces_tied_on_citation_days_are_ranked_by_id(spark):
    meter_days = [
        ("B", "01"),
        ("A", "02"),
        ("A", "02"),
        ("a", "03"),
        (None, "04"),
        ("B", "32"),
    ]
    tickets = (
        make_ticket(1, f"2023-01-{day}", meter_id=meter) for meter, day in meter_days
    )
    tables = {
        CITATIONS: make_staged_df(spark, CITATIONS, *tickets),
        INVENTORY: make_staged_df(
            spark, INVENTORY, *({"spaceid": space} for space in "ABC")
        ),
    }
    fact_df, meters_df = build_gold_tables(
        tables, ["fact_citation", "dim_meter"]
    ).values()
    ranked = rows(enforcement.rank_most_enforced_spaces(fact_df, meters_df))
    assert ranked == [(1, "A", 1, 4, 0.25), (2, "B", 1, 4, 0.25)]


def test_session_spans_midnight_and_latest_event_determines_vacancy(spark):
    readings_df = make_typed_df(
        spark,
        OCCUPANCY,
        make_sensor_reading("A", "2023-03-02T00:00:01", "VACANT"),
        make_sensor_reading("A", "2023-03-01T23:59:59.5", "OCCUPIED")
        | {RUN_ID: SECOND_RUN},
        *(
            make_sensor_reading(space, "2023-03-02", state)
            for space in "AB"
            for state in ("VACANT", "OCCUPIED")
        ),
    )
    sessions = rows(
        occupancy.sessionize_occupancy(readings_df),
        "spaceid",
        "occupancystate",
        "seconds",
        "readings",
    )
    assert sessions == [
        ("A", "OCCUPIED", 1.5, 2),
        ("A", "VACANT", None, 1),
        ("B", "OCCUPIED", None, 1),
    ]
    vacant_df = occupancy.get_vacant_spaces(
        readings_df, make_typed_df(spark, INVENTORY, ELM, {"spaceid": "B"})
    )
    assert rows(vacant_df, "spaceid", "vacant_since") == [
        ("A", datetime(2023, 3, 2, 0, 0, 1))
    ]


def test_vacant_space_enforcement_share_counts_distinct_days_not_tickets(spark):
    states = {"A": "VACANT", "B": "VACANT", "C": "OCCUPIED"}
    readings_df = make_typed_df(
        spark,
        OCCUPANCY,
        *(
            make_sensor_reading(space, "2023-03-01", state)
            for space, state in states.items()
        ),
    )
    inventory_df = make_typed_df(
        spark, INVENTORY, *({"spaceid": space} for space in states)
    )
    meter_days = [
        *[("A", "2023-01-01")] * 3,
        ("A", None),
        ("B", "N/A"),
        ("C", "2023-01-02"),
    ]
    tickets = (
        make_ticket(number, day, meter_id=space)
        for number, (space, day) in enumerate(meter_days)
    )
    fact_df = fact_citation(make_typed_df(spark, CITATIONS, *tickets))
    result_df = enforcement.with_enforcement_share(
        occupancy.get_vacant_spaces(readings_df, inventory_df), fact_df
    )
    assert rows(result_df, "spaceid", "enforcement_share") == [("A", 0.5), ("B", 0.0)]


def test_addresses_cluster_by_shared_coordinates_and_imputation_uses_most_ticketed_point(
    spark,
):
    locations = [
        *[(1, "b", "2")] * 2,
        (2, " B ", "1"),
        (3, "a", "2"),
        (4, "b", "0"),
        (5, "c", "0"),
    ]
    tickets = (
        make_ticket(n, location=address, loc_lat=lat, loc_long="5")
        for n, address, lat in locations
    )
    citations_df = make_typed_df(spark, CITATIONS, *tickets)
    assert rows(places.cluster_addresses(citations_df)) == [
        ("A", "A", 2, 2),
        ("B", "A", 2, 2),
    ]
    imputed = rows(places.impute_missing_coordinates(citations_df))
    assert imputed == [("4", "B", 1, 5, 1), ("5", "C", None, None, 0)]


def test_citation_validation_accepts_boundary_values_and_rejects_out_of_range(spark):
    boundary_fields = {
        "issue_time": "2359",
        "fine_amount": "0",
        "loc_lat": "90",
        "loc_long": "-180",
    }
    invalid_fields = {
        "issue_time": "2360",
        "fine_amount": "-0.01",
        "loc_lat": "90.1",
        "loc_long": "1",
    }
    tickets = make_ticket(1, "2023-03-01T23:59:59", **boundary_fields), make_ticket(
        " ", "2023-03-02", **invalid_fields
    )
    accepted_df, rejected_df = split_citations(make_raw_df(spark, CITATIONS, *tickets))
    assert rows(accepted_df, "ticket_number") == [("1",)]
    assert rows(rejected_df, "reasons") == [
        ("no_ticket,future_date,bad_time,bad_fine,bad_point",)
    ]
