"""Tests for streaming restarts, late-arriving data and batch replays."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import to_date

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, RUN_ID
from curbline.sources.bronze import FULL, Landing, land_runs
from curbline.storage import files, versions
from curbline.storage.lake import Lake
from curbline.storage.workspace import get_checkpoint_dir
from curbline.streaming import citations, sensors, turnover, vacating
from curbline.streaming.event_log import DAY, EventLog
from tests.builders import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    to_local_path,
    make_raw_df,
    make_sensor_reading,
    rows,
    values,
)


@pytest.fixture
def land(spark, lake):
    def land_run(dataset, run, *records, lake=lake):
        raw_df = make_raw_df(spark, dataset, *records, run=run).coalesce(1)
        land_runs(lake, dataset, raw_df, offered=[Landing(run, FULL)])

    return land_run


def delete_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash just after the batch's writes."""
    (commits_dir,) = to_local_path(lake.state("streams")).glob("*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in commits_dir.glob(f"*{last_batch_id}*"):
        file.unlink()


def test_append_silver_writes_each_row_exactly_once(lake, land):
    land(CITATIONS, FIRST_RUN, {"agency": "021"}, {"agency": "021"})
    citations.append_silver(lake, CITATIONS)
    land(CITATIONS, SECOND_RUN, {"agency": "N/A"})
    citations.append_silver(lake, CITATIONS)
    delete_last_commit(lake)
    silver = citations.append_silver(lake, CITATIONS)
    assert rows(silver, "agency", RUN_ID) == [
        (21, FIRST_RUN),
        (21, FIRST_RUN),
        (None, SECOND_RUN),
    ]


def test_daily_volume_includes_late_tickets_and_is_idempotent_on_replay(lake, land):
    old_ticket = {"ticket_number": "1", "issue_date": "2021-06-01", "fine_amount": "10"}
    land(CITATIONS, FIRST_RUN, old_ticket, {"fine_amount": "5"})
    land(
        CITATIONS,
        SECOND_RUN,
        old_ticket | {"issue_date": "2023-03-01", "fine_amount": "N/A"},
    )
    citations.update_daily_volume(lake, files_per_batch=1)
    land(CITATIONS, THIRD_RUN, old_ticket)
    citations.update_daily_volume(lake)
    delete_last_commit(lake)
    assert rows(citations.update_daily_volume(lake)) == [
        (date(2021, 6, 1), 2, Decimal("20.00")),
        (date(2023, 3, 1), 1, None),
        (None, 0, Decimal("5.00")),
    ]


@pytest.mark.parametrize("is_scratch", [True, False])
def test_reingested_run_replaces_its_rows_and_aggregates(spark, lake, land, is_scratch):
    lake = Lake.scratch(spark) if is_scratch else lake
    land(CITATIONS, FIRST_RUN, {"ticket_number": "1", "fine_amount": "1"}, lake=lake)
    for fines in ([10, 10, 20], [10, 10], []):
        records = ({"ticket_number": "2", "fine_amount": str(fine)} for fine in fines)
        land(CITATIONS, SECOND_RUN, *records, lake=lake)
        assert values(citations.append_silver(lake, CITATIONS), "fine_amount") == [
            1,
            *fines,
        ]
        assert rows(citations.update_daily_volume(lake)) == [
            (None, 1 + len(fines), 1 + sum(fines))
        ]


def test_deduplication_reads_compacted_batches_and_only_matching_events(
    spark, lake, monkeypatch
):
    def make_events(*event_ids):
        ids_df = spark.range(1, numPartitions=1).selectExpr(
            f"explode(array{event_ids}) AS id"
        )
        return ids_df.selectExpr(
            "id", "make_timestamp_ntz(2023, 3, 1 + id % 2, 0, 0, 0) AS time"
        )

    monkeypatch.setattr(versions, "MERGED_AT_ONCE", 3)
    log = EventLog.named(lake, "events", "id int, time timestamp_ntz", "time")
    for batch_id in range(10):
        log.append(make_events(0, batch_id), batch_id)
    assert values(log.read(), "id") == list(range(10))
    matches = log.repeated_by(make_events(0, 98).withColumn(DAY, to_date("time")), 10)
    assert values(matches, "id") == [0]
    input_dirs = {
        file.partition("/events/")[2].partition("/")[0] for file in matches.inputFiles()
    }
    assert input_dirs == {"batches=0-8", "batch=9"}


def test_event_log_deduplicates_regardless_of_lateness(lake, land):
    old_ts = "2022-01-01T05:00:00.000"
    new_ts = "2023-03-01T05:00:00"
    land(
        OCCUPANCY,
        FIRST_RUN,
        make_sensor_reading("A", old_ts, None),
        make_sensor_reading("A", new_ts, "VACANT"),
    )
    sensors.update_event_log(lake)
    duplicate = make_sensor_reading("A", "2022-01-01 05:00:00", None)
    land(
        OCCUPANCY,
        SECOND_RUN,
        duplicate,
        make_sensor_reading("A", old_ts, "VACANT"),
        make_sensor_reading(None, new_ts, "VACANT"),
    )
    sensors.update_event_log(lake)
    delete_last_commit(lake)
    assert rows(sensors.update_event_log(lake)) == [
        ("A", datetime(2022, 1, 1, 5), "VACANT"),
        ("A", datetime(2022, 1, 1, 5), None),
        ("A", datetime(2023, 3, 1, 5), "VACANT"),
    ]


def test_late_event_does_not_overwrite_newer_status(lake, land):
    land(
        OCCUPANCY, FIRST_RUN, make_sensor_reading("A", "2023-03-01T05:00:00", "VACANT")
    )
    sensors.update_space_status(lake)
    late_event = make_sensor_reading("A", "2023-03-01T04:00:00", "OCCUPIED")
    land(
        OCCUPANCY, SECOND_RUN, late_event, make_sensor_reading("B", "2023-03-02", None)
    )
    sensors.update_space_status(lake)
    delete_last_commit(lake)
    assert rows(sensors.update_space_status(lake)) == [
        ("A", datetime(2023, 3, 1, 5), "VACANT", True, SECOND_RUN),
        ("B", datetime(2023, 3, 2), None, False, SECOND_RUN),
    ]


@pytest.mark.usefixtures("other_settings")
def test_turnover_counts_events_within_lateness_bounds_exactly_once(spark, lake, land):
    inventory = make_raw_df(spark, INVENTORY, {"spaceid": "A", "blockface": "0 ELM ST"})
    duplicate = make_sensor_reading("A", "2023-03-02T05:10:00", "OCCUPIED")
    land(
        OCCUPANCY,
        SECOND_RUN,
        duplicate,
        make_sensor_reading("Z", "2023-03-02T07:00:00", "VACANT"),
    )
    turnover.update_block_turnover(lake, inventory)
    boundary_event = make_sensor_reading("A", "2023-03-01T06:00:00", "VACANT")
    too_late = make_sensor_reading("A", "2023-03-01T05:59:59", "VACANT")
    too_early = make_sensor_reading("A", "2023-03-03T07:00:01", "VACANT")
    land(OCCUPANCY, THIRD_RUN, duplicate, boundary_event, too_late, too_early)
    turnover.update_block_turnover(lake, inventory)
    delete_last_commit(lake)
    assert rows(turnover.update_block_turnover(lake, inventory)) == [
        ("0 ELM ST", datetime(2023, 3, 1, 6), 0, 1),
        ("0 ELM ST", datetime(2023, 3, 2, 5), 1, 0),
        (None, datetime(2023, 3, 2, 7), 0, 1),
    ]


def test_turnover_recovers_from_batch_failure_before_table_write(
    spark, lake, land, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    inventory = make_raw_df(spark, INVENTORY)
    event = make_sensor_reading("A", "2023-03-02T05:10:00", "OCCUPIED")
    land(OCCUPANCY, SECOND_RUN, event, event)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(turnover, "_block_totals", fail)
        turnover.update_block_turnover(lake, inventory)
    land(OCCUPANCY, THIRD_RUN, event)
    turnover_df = turnover.update_block_turnover(lake, inventory)
    assert rows(turnover_df) == [(None, datetime(2023, 3, 2, 5), 1, 0)]


def test_turnover_counts_run_ingested_days_out_of_order(spark, lake, land):
    for run, ts in (("20230320_060000", "2023-03-20"), (FIRST_RUN, "2023-03-01")):
        land(OCCUPANCY, run, make_sensor_reading("A", ts, "VACANT"))
        turnover_df = turnover.update_block_turnover(
            lake, make_raw_df(spark, INVENTORY)
        )
    assert rows(turnover_df) == [
        (None, datetime(2023, 3, day), 0, 1) for day in (1, 20)
    ]


def test_tickets_join_departures_regardless_of_arrival_order(spark, lake, land):
    def make_ticket(ticket_number, space_id):
        issue_fields = {"issue_date": "2023-02-01", "issue_time": "1630"}
        return {"ticket_number": ticket_number, "meter_id": space_id} | issue_fields

    scratch_tables = files.list_names(spark, get_checkpoint_dir(spark))
    land(CITATIONS, FIRST_RUN, make_ticket("1", "A"), make_ticket("3", "C"))
    land(
        OCCUPANCY, FIRST_RUN, make_sensor_reading("B", "2023-02-02T03:30:00", "VACANT")
    )
    assert vacating.update_ticket_vacancies(lake).isEmpty()

    land(CITATIONS, SECOND_RUN, make_ticket("2", "B"))
    assert values(vacating.update_ticket_vacancies(lake), "ticket_number") == ["2"]

    times = {
        "A": "2023-02-02T00:30:00",
        "B": "2023-02-02T01:30:00.5",
        "C": "2023-02-02T03:30:01",
    }
    land(
        OCCUPANCY,
        SECOND_RUN,
        *(
            make_sensor_reading(space_id, ts, "VACANT")
            for space_id, ts in times.items()
        ),
    )
    vacating.update_ticket_vacancies(lake)
    delete_last_commit(lake)
    matches = vacating.update_ticket_vacancies(lake)
    assert rows(matches, "ticket_number", "seconds_to_vacate") == [
        ("1", 3600.0),
        ("2", 7200.5),
    ]
    assert files.list_names(spark, get_checkpoint_dir(spark)) == scratch_tables
