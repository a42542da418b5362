"""Test that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quadrel.plans.consultation.models import character_encoder
from quadrel.sources.stored import Manifest, published_folders
from quadrel.sources.tables import read_table, stream_table
from quadrel.streaming import plain_sql
from quadrel.streaming.catalog import catalog_history_job, kpi_summary_job
from quadrel.streaming.consultation import indexing_job, build_retrieval_job
from quadrel.streaming.jobs import STATE_STORE_SETTINGS, build_append_job
from quadrel.streaming.queries import (
    READMISSION_COEFFICIENTS,
    READMISSION_INTERCEPT,
    stream_transcript_indexing,
)
from quadrel.streaming.readmission import score_monitor_job, build_scoring_job
from quadrel.streaming.repeats import deduplicate_stream
from quadrel.streaming.targeting import doctor_rollup_job
from tests.support import slow
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.data import to_arrow_table, read_rows, write_tables


class StreamSimulator:
    """Writes a table's rows in random order to three Parquet files and builds a job that streams them."""

    def __init__(self, spark, source, table, folder, make_job):
        self.rows = read_rows(source, table)
        random.Random(0).shuffle(self.rows)
        self.table = table
        self.inbox = folder / f"{table}.parquet"
        self.inbox.mkdir()
        self.job = lambda: make_job(
            stream_table(spark, str(folder), table, bytes_per_batch=1), f"{folder}/job"
        )

    def deliver(self, *parts):
        for part in parts:
            pq.write_table(
                to_arrow_table(self.table, self.rows[part::3]),
                self.inbox / f"{part}.parquet",
            )


def build_job_cases(spark, data_dir):
    """Map each job name to its input table, job factory and reference SQL for the expected output."""
    recordings_df = read_table(spark, data_dir, "recordings")
    chunks_df = read_table(spark, data_dir, "stored_chunks")
    return {
        "history": (
            "catalog_rows",
            catalog_history_job,
            plain_sql.STREAM_CATALOG_HISTORY,
        ),
        "kpis": ("stage_titles", kpi_summary_job, plain_sql.STREAM_KPI_SUMMARY),
        "monitor": ("risk_scores", score_monitor_job, plain_sql.STREAM_SCORE_MONITOR),
        "rollup": ("prescriptions", doctor_rollup_job, plain_sql.STREAM_DOCTOR_ROLLUP),
        "scoring": (
            "encounters",
            lambda encounters_df, root: build_scoring_job(
                encounters_df, root, READMISSION_INTERCEPT, READMISSION_COEFFICIENTS
            ),
            plain_sql.STREAM_READMISSION_SCORING,
        ),
        "retrieval": (
            "questions",
            lambda questions_df, root: build_retrieval_job(
                questions_df, recordings_df, chunks_df, root
            ),
            plain_sql.STREAM_QUESTION_RETRIEVAL,
        ),
    }


@pytest.mark.parametrize(
    "name", ["history", "kpis", "monitor", "rollup", "scoring", "retrieval"]
)
def test_resumed_job_matches_batch_result(spark, rough, tmp_path, name):
    table, make_job, sql = build_job_cases(spark, rough)[name]
    simulator = StreamSimulator(spark, rough, table, tmp_path, make_job)
    simulator.deliver(0)
    assert not simulator.job().catch_up().isEmpty()
    simulator.deliver(1, 2)
    assert_matches_sql(simulator.job().catch_up(), sql, rough)
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


@pytest.mark.parametrize("name", ["history", "kpis", "monitor", "rollup", "retrieval"])
def test_writes_exactly_once_despite_failure_before_or_after_commit(
    spark, rough, tmp_path, monkeypatch, name
):
    table, make_job, sql = build_job_cases(spark, rough)[name]
    simulator = StreamSimulator(spark, rough, table, tmp_path, make_job)
    simulator.deliver(0, 1, 2)
    original_commit = Manifest.commit
    failure_points = ["none", "before", "after"]

    def commit_with_failures(manifest, previous, **changes):
        failure_point = (
            failure_points.pop(0)
            if failure_points and manifest.root.endswith("/table")
            else "none"
        )
        if failure_point != "before":
            original_commit(manifest, previous, **changes)
        if failure_point != "none":
            raise InterruptedError("stopped")

    monkeypatch.setattr(Manifest, "commit", commit_with_failures)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            simulator.job().catch_up()
    assert_matches_sql(simulator.job().catch_up(), sql, rough)


@pytest.mark.usefixtures("nothing_is_small")
def test_history_matches_sql_when_batch_keys_exceed_size_limit(spark, rough, tmp_path):
    simulator = StreamSimulator(
        spark, rough, "catalog_rows", tmp_path, catalog_history_job
    )
    simulator.deliver(0, 1, 2)
    assert_matches_sql(
        simulator.job().catch_up(), plain_sql.STREAM_CATALOG_HISTORY, rough
    )


def test_late_arriving_rows_split_merge_and_remove_existing_versions(spark, tmp_path):
    def make_row(show_id, day, title):
        return {
            "platform": "p",
            "show_id": show_id,
            "title": title,
            "delivered_at": datetime(2025, 1, day),
        }

    first_day_rows = [
        make_row(show_id, 1, "x")
        for show_id in ("split", "joined", "cancelled", "untouched")
    ]
    batches = [
        [
            *first_day_rows,
            make_row("split", 5, "x"),
            make_row("joined", 3, "y"),
            make_row("joined", 5, "x"),
            make_row("untouched", 4, "y"),
        ],
        [make_row("split", 7, "z"), make_row("joined", 7, "x")],
        [make_row("split", 3, "y"), make_row("joined", 3, "contradiction")],
        [make_row(None, 2, "keyless")],
        [make_row("cancelled", 1, "contradiction")],
    ]
    input_dir = tmp_path / "catalog_rows.parquet"
    input_dir.mkdir()
    for batch_index, batch in enumerate(batches):
        pq.write_table(
            to_arrow_table("catalog_rows", batch), input_dir / f"{batch_index}.parquet"
        )
        history_df = catalog_history_job(
            stream_table(spark, str(tmp_path), "catalog_rows"), f"{tmp_path}/job"
        ).catch_up()
        cumulative_dir = write_tables(
            tmp_path / f"after-{batch_index}",
            catalog_rows=sum(batches[: batch_index + 1], []),
        )
        assert_matches_sql(history_df, plain_sql.STREAM_CATALOG_HISTORY, cumulative_dir)


def test_micro_batch_writes_only_affected_titles(spark, given, tmp_path):
    simulator = StreamSimulator(
        spark, given, "catalog_rows", tmp_path, catalog_history_job
    )
    simulator.deliver(0)
    n_versions = simulator.job().catch_up().count()
    new_row = {"platform": "p", "show_id": "new", "delivered_at": datetime(2025, 1, 1)}
    pq.write_table(
        to_arrow_table("catalog_rows", [new_row]), simulator.inbox / "one.parquet"
    )
    assert simulator.job().catch_up().count() == n_versions + 1 > 100
    assert (
        spark.read.parquet(
            published_folders(spark, f"{tmp_path}/job/table")[-1]
        ).count()
        == 1
    )


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    entries = [{"encounter_id": 1, "score": 0.5}] * 30_000 + [
        {"encounter_id": 1},
        {"encounter_id": 2, "score": 0.5},
    ]
    scores_df = stream_table(
        spark, write_tables(tmp_path, risk_scores=entries), "risk_scores"
    )
    job = build_append_job(
        deduplicate_stream(scores_df.select("encounter_id", "score")), f"{tmp_path}/job"
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert_rows(job.read(), [(1, 0.5), (1, None), (2, 0.5)])
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_transcripts_are_indexed_incrementally(spark, given, tmp_path):
    simulator = StreamSimulator(
        spark,
        given,
        "transcripts",
        tmp_path,
        partial(indexing_job, encoder=character_encoder),
    )
    simulator.deliver(0)
    assert_rows(simulator.job().catch_up(), slow.index_transcripts(simulator.rows[::3]))
    simulator.deliver(1, 2)
    assert_rows(simulator.job().catch_up(), slow.index_transcripts(simulator.rows))


def test_full_transcript_table_is_indexed(spark, data_dir):
    assert_rows(
        stream_transcript_indexing(spark, data_dir),
        slow.index_transcripts(read_rows(data_dir, "transcripts")),
    )
