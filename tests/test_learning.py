"""Evaluate models against simple baselines on held-out data and check for data leakage."""

from datetime import date, timedelta

import pytest

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, RUN_ID
from curbline.functions import clock
from curbline.learning import queries
from curbline.learning.enforcement_risk import predict_ticket_risk
from curbline.learning.queries import CITATION_CUTOFF, POLL_CUTOFF
from curbline.learning.vacancy import predict_vacancy
from curbline.learning.volume_forecast import forecast_agency_volume
from curbline.models.silver import read_typed
from curbline.specs import load_sql_spec
from tests.builders import make_sensor_reading, rows, make_typed_df
from tests.comparison import assert_same_rows, run_reference_sql

FIRST_TEST_RUN = clock.make_run_id(POLL_CUTOFF)


@pytest.fixture(params=["data_dir", "large_dir"])
def sample_dir(request):
    return request.getfixturevalue(request.param)


def _compute_roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def _filter_before_cutoff(citations_df):
    return citations_df.where(clock.date_of("issue_date") < CITATION_CUTOFF)


def test_risk_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    predictions = queries.learn_enforcement_risk(spark, sample_dir).toPandas()
    baseline_auc = _compute_roc_auc(predictions.prior_tickets, predictions.cited)
    assert _compute_roc_auc(predictions.risk, predictions.cited) >= baseline_auc - 0.02
    assert predictions.risk.mean() == pytest.approx(predictions.cited.mean(), abs=0.05)


def test_risk_model_ignores_holdout_citations(spark, data_dir):
    citations_df, inventory_df = (
        read_typed(spark, data_dir, dataset) for dataset in (CITATIONS, INVENTORY)
    )
    scores_with_holdout, scores_without_holdout = (
        rows(
            predict_ticket_risk(input_df, inventory_df, CITATION_CUTOFF),
            "spaceid",
            "risk",
        )
        for input_df in (citations_df, _filter_before_cutoff(citations_df))
    )
    assert_same_rows(scores_with_holdout, scores_without_holdout)


def test_risk_is_zero_without_history(spark):
    citation = {"ticket_number": "1", "meter_id": "A", "issue_date": "2023-02-28"}
    inventory_df = make_typed_df(spark, INVENTORY, {"spaceid": "A"}, {"spaceid": None})
    scored_df = predict_ticket_risk(
        make_typed_df(spark, CITATIONS, citation), inventory_df, CITATION_CUTOFF
    )
    assert rows(scored_df) == [("A", 0, True, 0.0)]


POLLS_SQL = f"""
    SELECT DISTINCT spaceid, run_id, run_id[10:11]::INTEGER AS hour,
        (occupancystate = 'VACANT')::INTEGER AS vacant, run_id < '{FIRST_TEST_RUN}' AS is_past
    FROM meter_occupancy WHERE spaceid IS NOT NULL AND occupancystate IN ('VACANT', 'OCCUPIED')
"""


def test_vacancy_model_beats_per_space_mean_baseline(spark, sample_dir):
    sql = (
        "SELECT spaceid, avg(vacant) FROM polls WHERE is_past GROUP BY ROLLUP (spaceid)"
    )
    vacancy_rates = dict(run_reference_sql(sample_dir, sql, polls=POLLS_SQL))
    predictions = queries.learn_vacancy(spark, sample_dir).toPandas()

    def sum_squared_error(p_vacant):
        occupied_polls = predictions.polls - predictions.vacant_polls
        return (
            predictions.vacant_polls * (1 - p_vacant) ** 2
            + occupied_polls * p_vacant**2
        ).sum()

    baseline = predictions.spaceid.map(vacancy_rates).fillna(vacancy_rates[None])
    assert sum_squared_error(predictions.p_vacant) < 0.95 * sum_squared_error(baseline)


def test_vacancy_model_ignores_holdout_labels_and_scores_unseen_spaces(spark):
    def predict_with_holdout_state(state):
        holdout_polls = (
            make_sensor_reading(space_id, None, state) | {RUN_ID: FIRST_TEST_RUN}
            for space_id in ("A", "new")
        )
        invalid_run_poll = make_sensor_reading("A", None, "VACANT") | {RUN_ID: "manual"}
        polls_df = make_typed_df(
            spark,
            OCCUPANCY,
            make_sensor_reading("A", None, "VACANT"),
            invalid_run_poll,
            *holdout_polls,
        )
        return rows(
            predict_vacancy(polls_df, POLL_CUTOFF), "spaceid", "hour", "p_vacant"
        )

    (_, _, p_seen), (_, _, p_unseen) = predictions = predict_with_holdout_state(
        "VACANT"
    )
    assert predictions == predict_with_holdout_state("OCCUPIED")
    assert 0.5 < p_unseen < p_seen < 1


def test_forecast_beats_seasonal_naive_and_monthly_mean_baselines(spark, sample_dir):
    sql = "SELECT [agency, issue_date::DATE - DATE '2023-02-01'], count(DISTINCT ticket_number)"
    daily_counts = run_reference_sql(
        sample_dir,
        f"{sql} FROM source GROUP BY 1",
        source=load_sql_spec("typed_citations"),
    )
    volumes = {tuple(key): ticket_count for key, ticket_count in daily_counts}
    model_error = seasonal_naive_error = monthly_mean_error = 0
    for agency, day, actual, forecast in rows(
        queries.forecast_daily_volume(spark, sample_dir)
    ):
        days_ahead = (day - CITATION_CUTOFF).days
        history = [volumes.get((agency, offset), 0) for offset in range(-28, 0)]
        assert actual == volumes.get((agency, days_ahead), 0)
        model_error += abs(actual - forecast)
        seasonal_naive_error += abs(actual - history[21 + days_ahead % 7])
        monthly_mean_error += abs(actual - sum(history) / 28)
    assert model_error < min(seasonal_naive_error, monthly_mean_error)
    assert model_error < 0.9 * max(seasonal_naive_error, monthly_mean_error)


def test_forecast_extrapolates_constant_volume(spark):
    days = [str(date(2023, 1, 31) - timedelta(days=offset)) for offset in range(21)]
    citations = [
        {"ticket_number": n, "agency": "7", "issue_date": day}
        for day in days
        for n in "112"
    ]
    forecast_df = forecast_agency_volume(
        make_typed_df(spark, CITATIONS, *citations), CITATION_CUTOFF
    )
    assert [value for (value,) in rows(forecast_df, "forecast")] == pytest.approx(
        [2.0] * 28
    )
