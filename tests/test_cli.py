"""End-to-end CLI tests, from an empty lake to the dashboard reports."""

from uuid import uuid4

import pytest

from curbline import cli
from curbline.specs import load_sql_spec
from tests.builders import rows, values
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, lake, tmp_path):
    """Run a CLI command against the test lake and return its output DataFrame, if any."""

    def run(*args):
        output_path = tmp_path / uuid4().hex
        common_args = [
            "--lake",
            lake.root,
            "--namespace",
            lake.namespace,
            "--output",
            str(output_path),
        ]
        cli.main([*common_args, *args])
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run


def test_refresh_and_report_match_reference_sql(run, tiny_dir):
    row_counts_df = run("--bronze", tiny_dir, "refresh", "--build-id", "tonight")
    assert_matches_sql(
        row_counts_df.drop("attempt"), load_sql_spec("gold_row_counts"), tiny_dir
    )
    assert_matches_sql(
        run("report", "top-makes"), load_sql_spec("report_top_makes"), tiny_dir
    )


def test_all_jobs_run_after_ingest(run, tiny_dir):
    report_df = run(
        "ingest", "--captured", tiny_dir, "--run-time", "2023-03-16T08:00+02:00"
    )
    assert report_df.filter("run_id = '20230316_060000'").count() == 3
    jobs = "crawl validate clean stage build refresh widen upsert merge-locations refresh-months"
    for command in jobs.split():
        run(command)
    run("compact", "parking_citations")
    assert rows(run("restore", "silver_citations")) == rows(
        run("restore", "fact_citation")
    )
    assert values(run("ingest-history"), "status") == ["landed"] * 3
    assert rows(run("report", "daily-volume")) == rows(
        run("query", "report_daily_volume")
    )
    for name in (
        "silver-citations",
        "sensor-events",
        "block-turnover",
        "ticket-vacancies",
    ):
        run("stream", name)
    streamed_df = run("stream", "daily-volume").drop("total_fines")
    assert rows(streamed_df) == rows(run("report", "daily-volume"))
    assert run("expire", "--as-of", "2023-04-15T06:00").count() == 3
    assert run("expire", "--as-of", "2023-04-15T06:00:01").isEmpty()
    assert run("query", "report_daily_volume").isEmpty()
    assert run("stream", "space-status").isEmpty()


def test_incremental_load_after_backfill_adds_no_rows(run, tiny_dir):
    load_args = ("ingest-new", "--captured", tiny_dir, "--run-time")
    backfill_counts = rows(run(*load_args, "2023-03-15", "--backfill"))
    assert [load_kind for load_kind, _ in backfill_counts] == ["backfill"]
    assert rows(run(*load_args, "2023-03-16")) == backfill_counts
    run("expire", "--as-of", "2024-01-01")
    assert (
        sum(values(run("refresh-months"), "rows_after")) > 0.9 * backfill_counts[0][1]
    )


def test_check_files_validates_each_line(run, tmp_path):
    # The second record is intentionally truncated.
    (tmp_path / "in.jsonl").write_text(
        '{"geocodelocation": {"coordinates": [1, 2]}}\n{"make\n'
    )
    result_df = run(
        "check-files", str(tmp_path / "in.jsonl"), str(tmp_path / "malformed")
    )
    expected = [("malformed", None, '{"make'), ("ok", 2.0, None)]
    assert rows(result_df, "status", "geo_latitude", "raw_text") == expected


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("ingest --endpoint weather https://portal.example/a.json", "meter_occupancy"),
        (
            "ingest --endpoint meter_occupancy https://portal.example --page-size -1",
            "positive",
        ),
        ("expire --keep-days -5", "negative"),
        ("report top-makes", "not a complete table"),
    ],
)
def test_invalid_usage_exits_with_error_message(run, arguments, message):
    with pytest.raises(SystemExit, match=message):
        run(*arguments.split())
