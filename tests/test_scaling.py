"""Tests for cluster behaviour: efficient query plans and correct results under data skew and task retries."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc

from quadrel.operators.correlation import correlation_matrix
from quadrel.operators.encoding import plain_features
from quadrel.operators.logit import LogitDesign
from quadrel.operators.ordering import with_row_number, with_running_totals
from quadrel.operators.skew import SKEW_THRESHOLD_ROWS, find_skewed_keys
from quadrel.plans.consultation import plain_sql as consultation_sql
from quadrel.plans.consultation import queries as consultation
from quadrel.plans.readmission import queries as readmission
from quadrel.plans.scores import queries as scores
from quadrel.plans.targeting import plain_sql as targeting_sql
from quadrel.plans.targeting import queries as targeting
from quadrel.plans.warehouse import plain_sql as warehouse_sql
from quadrel.plans.warehouse import queries as warehouse
from quadrel.sources.stored import publish
from quadrel.sources.tables import SCHEMAS, read_table
from quadrel.streaming import plain_sql as streams_sql
from quadrel.streaming import queries as streams
from tests.support import slow
from tests.support.compare import (
    assert_fact_rows,
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
)
from tests.support.data import get_sample_data_dir, read_rows, write_tables


def get_scan_details(df, prefix: str) -> str:
    return " ".join(
        line for line in get_physical_plan(df).splitlines() if line.startswith(prefix)
    )


class TestPlans:
    @pytest.mark.parametrize(
        ("query", "unneeded"),
        [
            (warehouse.fact_history_audit, "description"),
            (warehouse.kpi_current_catalog, "description"),
            (readmission.encounter_duplicate_rows, "insulin"),
            (readmission.encounter_correlations, "insulin"),
            (readmission.hba1c_readmission_rates, "insulin"),
            (targeting.top_prescribers_by_specialty, "drug_name"),
            (consultation.consult_route_requests, "audio"),
        ],
    )
    def test_scan_prunes_unused_columns(self, spark, given, query, unneeded):
        read_schema = get_scan_details(query(spark, given), "ReadSchema")
        assert read_schema and unneeded not in read_schema

    @pytest.mark.parametrize(
        ("query", "condition"),
        [
            (warehouse.catalog_as_of, "GreaterThan(effective_to"),
            (warehouse.kpi_current_catalog, "EqualTo(effective_to"),
            (scores.score_confusion_matrix, "In(outcome"),
            (targeting.prescription_rate_by_group, "In(prescribed"),
        ],
    )
    def test_filters_are_pushed_down(self, spark, given, query, condition):
        assert condition in get_scan_details(query(spark, given), "PushedFilters")

    @pytest.mark.parametrize(
        "query", [warehouse.catalog_as_of, targeting.top_prescribers_by_specialty]
    )
    def test_top_n_per_group_is_applied_before_shuffle(self, spark, given, query):
        assert ", Partial" in get_physical_plan(query(spark, given))

    def test_finding_rows_with_nulls_avoids_shuffle_and_python_udfs(self, spark, given):
        plan = get_physical_plan(readmission.encounter_rows_with_nulls(spark, given))
        assert "Exchange" not in plan and "Python" not in plan

    def test_chunking_uses_single_arrow_udf_without_shuffle(self, spark, given):
        plan = get_physical_plan(consultation.consult_chunk_transcripts(spark, given))
        assert "Exchange" not in plan and re.findall(r"\) (\w+Python)", plan) == [
            "ArrowEvalPython"
        ]


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("query", "statements"),
    [
        (targeting.prescription_trust_density, targeting_sql),
        (consultation.consult_transcribe_missing, consultation_sql),
        (consultation.consult_build_prompts, consultation_sql),
        (streams.stream_question_retrieval, streams_sql),
    ],
)
def test_results_match_sql_when_join_side_is_too_large_to_broadcast(
    spark, rough, query, statements
):
    assert_matches_sql(
        query(spark, rough), getattr(statements, query.__name__.upper()), rough
    )


@pytest.mark.usefixtures("nothing_is_small")
class TestSkewedKeys:
    @pytest.fixture(scope="class")
    @staticmethod
    def crowded(tmp_path_factory):
        """Write the smallest dataset with enough extra rows for one title, doctor and patient to trigger skew handling."""
        tables = {
            name: read_rows(get_sample_data_dir("sf0.001"), name) for name in SCHEMAS
        }
        title_key = {
            key: tables["stage_titles"][0][key] for key in ("platform", "stage_sk")
        }
        doctor_id = tables["doctors"][0]["doctor_id"]
        patient_id = tables["recordings"][0]["patient_id"]
        for n in range(1, 2 * SKEW_THRESHOLD_ROWS):
            start, name = (
                datetime(2024, 9, 20) + timedelta(minutes=n),
                [None, "x", "x", "y", "y"][n % 5],
            )
            end = slow.OPEN_END_DATE if n % 4 else start + timedelta(minutes=n % 3)
            timestamps = {
                "update_timestamp": start,
                "effective_from": start,
                "effective_to": end,
            }
            tables["title_history"].append(
                {**title_key, **timestamps, "fact_sk": f"added {n}", "title": name}
            )
            tables["catalog_rows"].append(
                {"platform": "p", "show_id": "s", "title": name, "delivered_at": start}
            )
            tables["prescriptions"].append(
                {"row_id": -n, "doctor_id": doctor_id, "age": n % 70}
            )
            tables["questions"].append(
                {"request_id": -n, "patient_id": patient_id, "question": "?"}
            )
        return write_tables(tmp_path_factory.mktemp("crowded"), **tables)

    def test_detects_skewed_keys(self, spark, crowded):
        keys = {
            "title_history": "stage_sk",
            "prescriptions": "doctor_id",
            "questions": "patient_id",
        }
        for table, key in keys.items():
            assert len(find_skewed_keys(read_table(spark, crowded, table), [key])) == 1

    @pytest.mark.parametrize(
        ("query", "statements"),
        [
            (warehouse.fact_history_audit, warehouse_sql),
            (warehouse.fact_attribute_changes, warehouse_sql),
            (warehouse.fact_change_detection, warehouse_sql),
            (warehouse.catalog_as_of, warehouse_sql),
            (targeting.doctor_register_reconciliation, targeting_sql),
            (consultation.consult_route_requests, consultation_sql),
            (streams.stream_catalog_history, streams_sql),
        ],
    )
    def test_skew_handling_preserves_results(self, spark, crowded, query, statements):
        assert_matches_sql(
            query(spark, crowded), getattr(statements, query.__name__.upper()), crowded
        )

    def test_scd2_merge_closes_all_open_versions_of_skewed_title(self, spark, crowded):
        expected = slow.merge_staged_titles_next_day(
            read_rows(crowded, "title_history"), read_rows(crowded, "stage_titles")
        )
        assert_fact_rows(warehouse.fact_scd2_merge(spark, crowded), expected)


class TestRetriedTasks:
    @pytest.fixture
    def numbers(self, spark):
        """Return a DataFrame of IDs 0 to 399 whose tasks fail on their first attempt after emitting all rows."""

        def fail_once(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("lost")

        return spark.range(400, numPartitions=2).mapInArrow(fail_once, "id bigint")

    def test_publish_writes_each_row_exactly_once(self, numbers, tmp_path):
        assert_rows(publish(numbers, str(tmp_path)), [(n,) for n in range(400)])

    def test_row_numbers_and_running_totals_have_no_gaps(self, numbers):
        assert_rows(
            with_row_number(numbers, [desc("id")], "place"),
            [(n, 400 - n) for n in range(400)],
        )
        totals_df = with_running_totals(
            numbers.selectExpr("id", "0 AS g"), ["g"], ["id"], ["id"]
        )
        assert_rows(
            totals_df.select("id", "running_id"),
            [(n, n * (n + 1) // 2) for n in range(400)],
        )

    def test_distributed_sums_count_each_row_once(self, numbers):
        assert correlation_matrix(numbers, ["id"]).first().n_pairs == 400
        assert (
            LogitDesign(
                numbers.selectExpr("id", "id % 2 AS y"), plain_features(["id"]), "y"
            ).n_rows
            == 400
        )
