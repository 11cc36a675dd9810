"""Test the models for holdout accuracy, data leakage and handling of missing training data."""

from datetime import date, datetime

import numpy as np
import pytest

from tests.helpers import (
    KEY_COLUMNS,
    to_row_multiset,
    run_duckdb_query,
    fact,
    feed_row,
    read_tables,
    write_tables,
)
from tieout.models.cause_tree import mismatch_cause_model
from tieout.models.clusters import hotel_mismatch_clusters
from tieout.models.late_data import late_revenue_nowcast, self_heal_model

HOLDOUT_START_DATE = date(2024, 2, 19)


def by_key(result, num_key_cols=5):
    return {row[:num_key_cols]: row[num_key_cols:] for row in to_row_multiset(result)}


@pytest.fixture(scope="module")
def untrained_dir(tmp_path_factory):
    """Write input tables with one mismatch to score and no earlier data to train on."""
    feed = [feed_row("H01", (1, 1, 5), 20)]
    facts = [fact(1, (1, 1, 7), 20)]
    return write_tables(
        tmp_path_factory.mktemp("untrained"), feed_rows=feed, property_facts=facts
    )


def test_self_healing_mismatches_get_higher_probabilities(spark, sample_dir):
    query = f"""
        WITH checks AS (
            SELECT {KEY_COLUMNS}, hours, sum(sign * revenue) AS difference,
                greatest(@sum(sign * bookings), @sum(sign * roomNights), @difference) < 0.01 agrees
            FROM (SELECT *, unnest([30, 198]) AS hours FROM key_lines)
            WHERE arrived_at <= date + to_hours(hours)
            GROUP BY {KEY_COLUMNS}, hours)
        SELECT {KEY_COLUMNS}, early.difference, late.agrees
        FROM checks early JOIN checks late USING ({KEY_COLUMNS})
        WHERE early.hours < late.hours AND NOT early.agrees AND date >= '{HOLDOUT_START_DATE}'"""
    labels = by_key(run_duckdb_query(sample_dir, query, "key_lines"), 6)
    probabilities = by_key(self_heal_model(spark, sample_dir), 6)
    assert set(probabilities) == set(labels)
    pos_scores = np.array([probabilities[key][0] for key in labels if labels[key][0]])[
        :, None
    ]
    neg_scores = np.array(
        [probabilities[key][0] for key in labels if not labels[key][0]]
    )
    assert (
        np.mean(pos_scores > neg_scores) + np.mean(pos_scores == neg_scores) / 2 >= 0.75
    )
    assert all(0 <= probability <= 1 for (probability,) in probabilities.values())


def test_nowcast_is_closer_to_settled_revenue_than_early_load(spark, sample_dir):
    query = f"""
        SELECT site_id, channelName, date,
            sum(revenue) FILTER (arrived_at <= date + to_hours(30)) AS early,
            sum(revenue) FILTER (arrived_at <= date + to_hours(198)) AS settled
        FROM key_lines WHERE side = 'warehouse' AND date >= '{HOLDOUT_START_DATE}'
        GROUP BY ALL HAVING early IS NOT NULL"""
    actuals = by_key(run_duckdb_query(sample_dir, query, "key_lines"), 4)
    nowcast = by_key(late_revenue_nowcast(spark, sample_dir), 4)
    assert set(nowcast) == set(actuals)
    early, settled, predicted = np.array(
        [(k[3], *actuals[k], *nowcast[k]) for k in actuals], float
    ).T
    assert predicted.sum() == pytest.approx(settled.sum(), rel=0.02)
    assert np.abs(predicted - settled).sum() < 0.9 * np.abs(early - settled).sum()


@pytest.mark.parametrize("model", [self_heal_model, late_revenue_nowcast])
def test_predictions_ignore_data_arriving_after_cutoff(
    spark, awkward_dir, tmp_path, model
):
    cutoff = datetime(2024, 2, 20, 6)
    tables = read_tables(awkward_dir)
    for name, column in (("feed_rows", "received_at"), ("property_facts", "loaded_at")):
        tables[name] = [row for row in tables[name] if row[column] <= cutoff]
    as_of_predictions, full_data_predictions = (
        to_row_multiset(
            model(spark, input_dir).filter(f"date = '{HOLDOUT_START_DATE}'")
        )
        for input_dir in (write_tables(tmp_path, **tables), awkward_dir)
    )
    assert as_of_predictions and as_of_predictions == full_data_predictions


@pytest.mark.parametrize(
    ("model", "fallback"),
    [
        (mismatch_cause_model, [None]),
        (self_heal_model, [None]),
        (late_revenue_nowcast, [7.0]),
        (hotel_mismatch_clusters, []),
    ],
)
def test_returns_fallback_without_training_data(spark, untrained_dir, model, fallback):
    assert [row[-1] for row in model(spark, untrained_dir).collect()] == fallback


def test_handles_single_cause_and_single_hotel_profile(spark, tmp_path):
    feed = [feed_row("H01", (1, 1, 5), day) for day in range(10, 21)]
    review = (
        1,
        136,
        "H01",
        date(2024, 2, 10),
        "META",
        "GENERIC",
        "feed_gap",
        datetime(2024, 3, 1),
    )
    input_dir = write_tables(tmp_path, feed_rows=feed, mismatch_reviews=[review])
    assert (
        list(by_key(mismatch_cause_model(spark, input_dir)).values())
        == [("feed_gap", 1.0)] * 2
    )
    assert hotel_mismatch_clusters(spark, input_dir).collect() == [
        (136, "H01", 1.0, 0.0, 0.0, 0)
    ]
