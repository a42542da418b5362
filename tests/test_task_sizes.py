"""Tests that large loads are partitioned into tasks based on input size. All records are synthetic."""

import json
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from quadrel.plans.warehouse import runner, staging
from quadrel.plans.warehouse.specs import BUNDLED_JOBS_DIR
from quadrel.sizing import enough_tasks
from quadrel.sources.tables import SCHEMAS
from tests.support.compare import assert_rows
from tests.support.data import write_file
from tests.support.landing import to_csv_text, week


def max_partition_row_count(df, partition_col) -> int:
    return (
        df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_large_input_file_is_split_into_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    max_partition_sizes = []
    original_count_copies = staging.count_copies

    def count_copies_spy(df):
        max_partition_sizes.append(max_partition_row_count(df, spark_partition_id()))
        return original_count_copies(df)

    monkeypatch.setattr(staging, "count_copies", count_copies_spy)
    monkeypatch.setattr(staging, "BYTES_PER_TASK", 4_000)
    monkeypatch.setattr(staging, "ROWS_PER_PIECE", 100)
    monkeypatch.setattr(runner, "ROWS_PER_TASK", 100)
    base_row = {
        "drug_name": "two\nlines",
        "prescribed": "Yes",
        "efficacy_rating": "NaN",
        "average_cost_eur": 0.0,
    }
    prescriptions = [{**base_row, "row_id": i, "doctor_id": i} for i in range(2_000)]
    duplicates = [{**row, "average_cost_eur": -0.0} for row in prescriptions[::10]]
    csv_text = to_csv_text(
        *prescriptions,
        *duplicates,
        {**base_row, "row_id": -1},
        fields=SCHEMAS["prescriptions"],
    )
    write_file(tmp_path / "exports/prescriptions/all.csv", csv_text)
    write_file(
        tmp_path / "exports/doctors", json.dumps({"doctor_id": 7, "specialty": "eyes"})
    )
    warehouse = runner.Warehouse(spark, str(tmp_path), BUNDLED_JOBS_DIR / "prescribing")
    original_conf = spark.conf.getAll

    report, *_ = warehouse.run_all("doctor_drugs", week(1))

    assert (report.n_rows, report.n_repeats, report.n_rejected, report.n_stored) == (
        2_201,
        200,
        1,
        2_000,
    )
    expected = [
        ("eyes", "two\nlines", 1, 1, 1),
        (None, "two\nlines", 1_999, 1_999, 1_999),
    ]
    assert_rows(warehouse.consumption_table("specialty_drugs"), expected)
    assert max(max_partition_sizes) <= 200
    for table_df in (
        warehouse.stage_tables("prescriptions").current(),
        warehouse.fact_table("doctor_drugs").read(),
    ):
        assert max_partition_row_count(table_df, input_file_name()) <= 200
    assert spark.conf.getAll == original_conf


def test_overlapping_jobs_use_max_shuffle_partitions_and_restore_conf(spark):
    def count_partitions() -> int:
        return spark.range(9).repartition("id").rdd.getNumPartitions()

    original_conf = spark.conf.getAll
    default_partitions = count_partitions()
    with pytest.raises(InterruptedError), enough_tasks(
        spark, 2, 1
    ), ExitStack() as first_job:
        assert count_partitions() == default_partitions
        first_job.enter_context(enough_tasks(spark, 291, 10))
        with enough_tasks(spark, 200, 10):
            assert count_partitions() == 30
            first_job.close()
            assert count_partitions() == 20
            raise InterruptedError
    assert spark.conf.getAll == original_conf
