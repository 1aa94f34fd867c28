"""Tests that the models outperform their baselines on held-out days without data leakage."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit, to_date

from daybook import Ledger
from daybook.functions.days import filter_before, date_range, start_of_day, utc
from daybook.models import anomalies, forecast, propensity, segments
from daybook.queries import estimates
from daybook.queries.arguments import MODEL_CUTOFF
from tests import ledgers
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def ledger(spark, sample_tables) -> Ledger:
    return Ledger.from_folder(spark, str(sample_tables / "sf0.1"))


def compute_roc_auc(scores, labels) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


def test_segments_have_low_inertia_and_saved_model_reproduces_them(ledger, tmp_path):
    assignments = segments.segment_users(ledger, str(tmp_path / "model"))
    users = assignments.toPandas()
    features = users[segments.FEATURE_COLUMNS].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users.segment == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= 0.55 * (features**2).sum()
    )

    reloaded = PipelineModel.load(str(tmp_path / "model")).transform(
        assignments.drop("segment")
    )
    assert collect_sorted_rows(
        reloaded.select(assignments.columns)
    ) == collect_sorted_rows(assignments)


@pytest.mark.parametrize(
    ("model", "table", "baseline"),
    [
        (propensity.denial_risk, "log", "past_denials"),
        (propensity.dormancy_risk, "operations", "idle_days"),
    ],
)
def test_scores_beat_baseline_without_data_leakage(
    ledger, tmp_path, model, table, baseline
):
    history = getattr(ledger, table)
    scored = model(history, ledger.users, MODEL_CUTOFF, str(tmp_path / "model"))
    users = scored.toPandas()
    assert users.score.between(0, 1).all()
    assert ((users.score - users.label) ** 2).mean() < users.label.var(ddof=0)
    assert compute_roc_auc(users.score, users.label) > compute_roc_auc(
        users[baseline], users.label
    )
    assert (
        PipelineModel.load(str(tmp_path / "model")).stages[-1].coefficients.norm(1) > 0
    )

    pre_cutoff_history = filter_before(history, start_of_day(MODEL_CUTOFF))
    users_without_balances = ledger.users.withColumn("user_balance", lit(None))
    pre_cutoff_scores = model(
        pre_cutoff_history,
        users_without_balances,
        MODEL_CUTOFF,
        str(tmp_path / "blind"),
    )
    assert_same_rows(
        *(
            collect_sorted_rows(result.select("id_user", "score"))
            for result in (pre_cutoff_scores, scored)
        )
    )


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(ledger):
    result = forecast.forecast_volume(ledger.operations, ledger.users, MODEL_CUTOFF)
    predictions = result.toPandas()
    assert (predictions.forecast >= 0).all()
    errors = (
        predictions[["forecast", "n_baseline"]]
        .sub(predictions.n_actual, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < errors.n_baseline

    operations_with_users = ledger.operations.join(ledger.users, "id_user")
    counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            operations_with_users.groupBy("id_country", to_date("dt")).count()
        )
    }
    for country, day, n_actual, n_baseline, _ in collect_sorted_rows(result):
        lag_weeks = (day - MODEL_CUTOFF).days // 7 + 1
        assert n_actual == counts.get((country, day), 0)
        assert n_baseline == counts.get((country, day - timedelta(weeks=lag_weeks)), 0)

    pre_cutoff_history = filter_before(ledger.operations, start_of_day(MODEL_CUTOFF))
    pre_cutoff_forecast = forecast.forecast_volume(
        pre_cutoff_history, ledger.users, MODEL_CUTOFF
    )
    assert_same_rows(
        collect_sorted_rows(pre_cutoff_forecast.drop("n_actual")),
        collect_sorted_rows(result.drop("n_actual")),
    )


def test_forecast_ignores_one_off_bulk_load_but_captures_payday_seasonality(spark):
    def get_daily_volume(day: date) -> int:
        return 30 if day.day == 20 else 20

    days = date_range(date(2026, 1, 1), date(2026, 3, 17))
    regular_events = [
        (start_of_day(day), 1) for day in days for _ in range(get_daily_volume(day))
    ]
    bulk_load = [(utc("2026-02-25"), 2)] * 900
    journal = [
        (operation_id, *event, 1, 1, "1.00")
        for operation_id, event in enumerate(regular_events + bulk_load)
    ]
    ledger = ledgers.ledger(spark, ledgers.SMALL_LEDGER | {"user_operations": journal})
    result = collect_sorted_rows(
        forecast.forecast_volume(ledger.operations, ledger.users, MODEL_CUTOFF)
    )
    assert len(result) == 2 * 14
    for country, day, *_, predicted in result:
        assert predicted == pytest.approx(
            get_daily_volume(day) if country == 1 else 0, rel=0.05
        )


def test_injected_anomalies_rank_first_and_normal_activity_is_not_flagged(spark):
    rng, start = random.Random(2), utc("2024-01-01")

    def make_baseline_event(user: int, day: int) -> tuple:
        # User 1 always transacts at night and user 2 always has large amounts.
        timestamp = start + timedelta(days=day, hours=2 if user == 1 else 12)
        return (
            timestamp,
            user,
            Decimal(rng.randrange(50, 150) * (10_000 if user == 2 else 1)),
        )

    events = [
        make_baseline_event(user, day)
        for user in range(1, 21)
        for day in range(30)
        for _ in range(3)
    ]
    events.append((start + timedelta(days=9, hours=12), 3, Decimal(1_000_000)))
    events += [(start + timedelta(days=14, hours=3), 4, Decimal(100))] * 8
    tables = {
        "user_operations": [
            (operation_id, timestamp, user, 1, -1, amount)
            for operation_id, (timestamp, user, amount) in enumerate(events)
        ],
        "log_users": [
            (start + timedelta(days=19), 5, 2, ledgers.make_audit_payload("denied"))
        ]
        * 9,
        "users": [(user, None, 1, 1) for user in range(1, 21)],
        "currencies": ledgers.SMALL_LEDGER["currencies"],
    }
    anomaly_rows = collect_sorted_rows(
        anomalies.detect_anomalous_account_days(ledgers.ledger(spark, tables))
    )
    assert [
        (rank, user, day, reason) for rank, user, day, _, reason, *_ in anomaly_rows
    ] == [
        (1, 3, date(2024, 1, 10), "amount"),
        (2, 4, date(2024, 1, 15), "night"),
        (3, 5, date(2024, 1, 20), "denials"),
    ]


@pytest.fixture(scope="module", params=["awkward", "one old row", "one recent row"])
def thin_folder(request, awkward_folder, tmp_path_factory) -> str:
    if request.param == "awkward":
        return awkward_folder
    timestamp = "2026-01-01" if request.param == "one old row" else "2026-03-17"
    history = {
        "user_operations": [(1, timestamp, 1, 1, 1, "0.00")],
        "log_users": [(timestamp, 1, 1, None)],
    }
    return ledgers.write_ledger_tables(
        tmp_path_factory.mktemp("thin"), ledgers.SMALL_LEDGER | history
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.user_segments,
        estimates.denial_risk_model,
        estimates.dormancy_model,
        estimates.volume_forecast,
        estimates.unusual_account_days,
    ],
)
def test_outputs_are_finite_for_sparse_or_edge_case_history(spark, thin_folder, query):
    result = query(spark, thin_folder)
    double_values = result.select(
        [name for name, dtype in result.dtypes if dtype == "double"]
    )
    assert np.isfinite(np.array(collect_sorted_rows(double_values), dtype=float)).all()


def test_short_history_is_split_in_half_for_training(spark, small, tmp_path):
    daily_operations = [
        (f"{day:02}", user, 1, 5) for day in range(1, 11) for user in (1, 2)
    ]
    journal = ledgers.journal(
        spark, *daily_operations, ("01", 4, 1, 5), ("02", 5, 1, 5)
    )
    with pytest.warns(UserWarning, match="Only 10 days"):
        scored = propensity.dormancy_risk(
            journal, small.users, date(2024, 1, 11), f"{tmp_path}/m"
        )
    assert [row[-1] > 0.5 for row in collect_sorted_rows(scored)] == [
        False,
        False,
        True,
        True,
    ]
    assert (tmp_path / "m" / "stages").is_dir()
