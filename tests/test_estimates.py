"""Tests that approximate queries stay within their error bounds on full tables."""

from collections import defaultdict

import numpy as np
import pytest

from quadrel.operators.profiling import approx_distinct_counts
from quadrel.plans.consultation.plain_sql import IS_USABLE
from quadrel.plans.consultation.queries import approx_nearest_chunks
from quadrel.plans.readmission.plain_sql import ENCOUNTER_COLUMN_PROFILE
from quadrel.plans.readmission.queries import approx_encounter_distincts
from quadrel.plans.scores.plain_sql import VALID_SCORES
from quadrel.plans.scores.queries import approx_score_auc
from quadrel.plans.targeting.queries import approx_prescription_quartiles
from quadrel.plans.warehouse.queries import approx_kpi_distincts
from quadrel.sources.tables import DRUG_MEASURES
from tests.support import slow
from tests.support.compare import assert_rows
from tests.support.data import connect_duckdb, read_rows


def test_approx_distinct_counts_per_column_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(
        f"SELECT column_name, n_filled, n_distinct FROM ({ENCOUNTER_COLUMN_PROFILE})"
    )
    expected = {
        name: (n_filled, pytest.approx(n_distinct, rel=0.05))
        for name, n_filled, n_distinct in exact.fetchall()
    }
    assert {
        row[0]: row[1:] for row in approx_encounter_distincts(spark, data_dir).collect()
    } == expected


def test_approx_distinct_counts_ignore_duplicates_order_and_partitioning(spark):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS many", "id % 3000 AS some", "id % 5 AS few"
    )
    expected = approx_distinct_counts(df).drop("n_filled").collect()
    for variant_df in (df.union(df), df.repartition(7), df.sortWithinPartitions("few")):
        assert_rows(approx_distinct_counts(variant_df).drop("n_filled"), expected)


def test_stored_sketches_estimate_distinct_directors_and_countries(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(
        """SELECT platform, count(*), count(DISTINCT director), count(DISTINCT country) FROM title_history
        WHERE release_year BETWEEN 2000 AND 2022 GROUP BY ROLLUP (platform) HAVING count(*) > 0"""
    )
    expected = {
        row[0]: (row[1], pytest.approx(row[2:], rel=0.05)) for row in exact.fetchall()
    }
    assert {
        row[0]: (row[1], row[2:])
        for row in approx_kpi_distincts(spark, data_dir).collect()
    } == expected


def test_approx_quartiles_per_drug_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for row in read_rows(data_dir, "prescriptions"):
        for measure in DRUG_MEASURES:
            if (
                row["drug_name"] is not None
                and row[measure] is not None
                and np.isfinite(row[measure])
            ):
                values[row["drug_name"], measure].append(row[measure])
    actual = approx_prescription_quartiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(values)
    for row in actual:
        group = np.array(values[row[:2]])
        for quantile, estimate in [(0.25, row.q1), (0.5, row.q2), (0.75, row.q3)]:
            assert (
                estimate in group
                and (group < estimate).mean() - 0.001
                <= quantile
                <= (group <= estimate).mean() + 0.001
            )
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert (row.n_values, row.n_above) == (
            len(group),
            (group > row.upper_fence).sum(),
        )


def test_approx_weekly_auc_is_within_tolerance(spark, data_dir):
    weekly_scores = connect_duckdb(data_dir).execute(
        f"""SELECT model_name, CAST(date_trunc('week', scored_at) AS DATE), list(outcome), list(score)
        FROM ({VALID_SCORES}) GROUP BY ALL"""
    )
    expected = {
        (model, week_start): (
            outcomes.count(1),
            outcomes.count(0),
            pytest.approx(slow.compute_auc(outcomes, scores), abs=0.003),
        )
        for model, week_start, outcomes, scores in weekly_scores.fetchall()
    }
    assert {
        row[:2]: row[2:] for row in approx_score_auc(spark, data_dir).collect()
    } == expected


def test_approx_nearest_chunks_across_patients_are_within_tolerance(spark, data_dir):
    questions, chunks = (
        dict(
            connect_duckdb(data_dir)
            .execute(f"SELECT {key}, embedding FROM {table} WHERE {IS_USABLE}")
            .fetchall()
        )
        for key, table in [("request_id", "questions"), ("chunk_id", "stored_chunks")]
    )
    actual = approx_nearest_chunks(spark, data_dir).collect()
    embeddings = np.array(list(chunks.values()))
    assert sorted(row.request_id for row in actual) == sorted(questions)
    n_within_tolerance = 0
    for request_id, chunk_id, distance in actual:
        assert distance == pytest.approx(
            np.square(np.subtract(questions[request_id], chunks[chunk_id])).sum()
        )
        n_within_tolerance += (
            distance
            <= 1.1 * np.square(embeddings - questions[request_id]).sum(axis=1).min()
        )
    assert n_within_tolerance >= 0.9 * len(actual)
