"""Test exact model columns against reference SQL and predictions against held-out outcomes."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook import Book
from duebook.plans.accounting import yields
from duebook.plans.models import queries, scorecard, scores, segments
from duebook.plans.models.transitions import STATES, RollModel
from duebook.settings import PINNED_SETTINGS
from duebook.sources.ledger import charges_as_of
from tests.books import LARGEST_AMOUNT, write_book
from tests.support import assert_same_rows, create_dataframe, run_reference_query

# Maps each model to the reference query for all its columns except the last (the prediction).
MODELS = {
    queries.default_risk_scores: "default_risk_outcomes",
    queries.cure_scores: "cure_outcomes",
    queries.collections_forecast: "collection_outcomes",
    queries.repayment_segments: "repayment_traits",
}


def get_validated_result(query, spark, data_dir):
    result_df = query(spark, str(data_dir))
    expected_dtypes, expected_rows = run_reference_query(MODELS[query], data_dir)
    assert result_df.dtypes[:-1] == expected_dtypes
    rows = result_df.collect()
    assert_same_rows([row[:-1] for row in rows], expected_rows)
    upper_bound = 4 if query is queries.repayment_segments else 1
    assert all(0 <= row[-1] <= upper_bound for row in rows)
    return {
        name: np.array([row[name] for row in rows], dtype=float)
        for name in result_df.columns
    }


def area_under_roc(labels, predictions):
    pairwise_diffs = predictions[labels == 1][:, None] - predictions[labels == 0]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_default_risk_scores_meet_auc_threshold_and_are_calibrated(spark, data_root):
    result = get_validated_result(
        queries.default_risk_scores, spark, data_root / "sf0.1"
    )
    assert area_under_roc(result["went_bad"], result["score"]) >= 0.75
    assert result["score"].mean() == pytest.approx(result["went_bad"].mean(), rel=0.25)


def test_cure_scores_meet_auc_threshold(spark, data_root):
    result = get_validated_result(queries.cure_scores, spark, data_root / "sf0.1")
    assert area_under_roc(result["cured"], result["score"]) >= 0.70


def test_forecast_outperforms_mean_baseline(spark, data_root):
    result = get_validated_result(
        queries.collections_forecast, spark, data_root / "sf0.01"
    )
    actual_share = result["collected"] / result["owed"]
    assert (
        np.mean((result["predicted_share"] - actual_share) ** 2)
        <= 0.6 * actual_share.var()
    )


def test_segments_are_compact_and_ordered_by_delinquency(spark, data_root):
    result = get_validated_result(
        queries.repayment_segments, spark, data_root / "sf0.01"
    )
    features = np.column_stack(
        [result["late_share"], result["unpaid_share"], result["mean_delay"]]
    )
    features, labels = (features - features.mean(0)) / features.std(0), result[
        "segment"
    ].astype(int)
    centroids = np.array([features[labels == segment].mean(0) for segment in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert np.mean(nearest_centroid == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.2 * (features**2).sum()
    assert np.all(np.diff(centroids.sum(1)) > 0)


@pytest.mark.parametrize(
    "model",
    [scores.default_risk_scores, scores.cure_scores, scores.collections_forecast],
)
def test_scores_have_no_leakage_from_future_payments_or_debit_results(
    spark, data_root, model
):
    as_of_date = date(2019, 11, 30)
    instalments_df = Book(spark, str(data_root / "sf0.01"), PINNED_SETTINGS).instalments
    masked_df = charges_as_of(instalments_df, as_of_date).withColumn(
        "resultflg", F.lit(0)
    )
    unmasked_scores, masked_scores = (
        [(row.applyid, row[-1]) for row in model(df, as_of_date, 4).collect()]
        for df in (instalments_df, masked_df)
    )
    assert len({score for _, score in unmasked_scores}) > 1
    assert_same_rows(unmasked_scores, masked_scores)


@pytest.mark.parametrize("query", MODELS, ids=MODELS.values())
@pytest.mark.parametrize("n_contracts", [0, 2])
def test_models_handle_insufficient_training_data(spark, tmp_path, query, n_contracts):
    charge = {
        "seqno": 1,
        "paytype": 12,
        "amount": Decimal(5),
        "repaydate": datetime(2019, 11, 20),
    }
    paid_charge = charge | {"realpaiddate": datetime(2020, 2, 2)}
    ledger_rows = [charge | {"applyid": 1}, paid_charge | {"applyid": 2}]
    data_dir = write_book(tmp_path, repay_schedule=ledger_rows[:n_contracts])
    assert len(get_validated_result(query, spark, data_dir)["applyid"]) == n_contracts


def test_backtest_matches_hand_calculated_values(spark):
    scored = [
        (0.0, False),
        (0.005, False),
        (0.01, True),
        (0.01, False),
        (0.6, True),
        (1.0, True),
    ]
    result_df = scorecard.score_backtest(
        spark.createDataFrame(scored, ["score", "went_bad"])
    )
    expected = [
        (0.5, 2, 2, 0.8, 1.0, 2 / 6, 2 / 3),
        (0.01, 2, 1, 0.01, 0.5, 4 / 6, 1.0),
        (0.0, 2, 0, 0.0025, 0.0, 1.0, 1.0),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_default_probabilities_with_absorbing_state_and_bucket_without_transitions():
    transitions = {
        ("current", "current"): 5,
        ("1-30", "current"): 1,
        ("1-30", "1-30"): 1,
        ("1-30", "31-60"): 1,
        ("1-30", "91+"): 1,
    }
    model = RollModel(
        np.array([[transitions.get((a, b), 0) for b in STATES] for a in STATES])
    )
    assert model.lifetime_chances() == pytest.approx([0, 1 / 3, 0, 0, 1, 0])
    assert model.default_chances(2)[STATES.index("1-30")] == pytest.approx(
        [0, 1 / 4, 5 / 16]
    )


def test_contract_yield_handles_extreme_schedules(spark, monkeypatch):
    cent, max_seqno = Decimal("0.01"), 2**31 - 1
    schedules = {
        1: [(1, 12, 100), (3, 14, 100)],
        2: [(2, 12, 100), (2, 13, 21)],
        3: [(1, 12, cent), (1, 13, LARGEST_AMOUNT)],
        4: [(1, 13, 150), (max_seqno, 12, 100), (max_seqno, 22, LARGEST_AMOUNT)],
    }
    ledger_rows = [
        {
            "applyid": applyid,
            "seqno": seqno,
            "paytype": paytype,
            "amount": Decimal(amount),
        }
        for applyid, charges in schedules.items()
        for seqno, paytype, amount in charges
    ]
    charges_df = create_dataframe(spark, "repay_schedule", ledger_rows)
    rates_df = yields.contract_yield(charges_df).select("applyid", "monthly_rate")
    assert dict(rates_df.collect()) == pytest.approx(
        {1: 0, 2: 0.1, 3: 1e18, 4: 0.5}, rel=1e-12, abs=0
    )

    monkeypatch.setattr(yields, "_MAX_STEPS", 1)
    with pytest.raises(Exception, match="did not converge"):
        yields.contract_yield(charges_df).collect()


def test_segmentation_logs_non_convergence(spark, messy_book, monkeypatch, caplog):
    monkeypatch.setattr(segments, "_MAX_STEPS", 1)
    queries.repayment_segments(spark, messy_book)
    assert "did not converge" in caplog.text
