"""Tests for the CLI commands. The patient and catalogue rows are synthetic."""

import json
from pathlib import Path

import pytest

from quadrel.cli import main
from quadrel.sources.formats import CSV
from quadrel.sources.stored import published_folders, read_published
from quadrel.sources.tables import read_table
from tests.support.compare import assert_rows
from tests.support.data import get_sample_data_dir, read_rows, write_file

README = Path(__file__).parents[1] / "README.md"


@pytest.fixture
def smallest():
    return get_sample_data_dir("sf0.001")


def test_listed_queries_have_descriptions_and_appear_in_readme(capsys):
    main(["list"])
    queries = dict(
        line.strip().split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    )
    assert "catalog_as_of" in queries and "read_table" not in queries
    assert [
        name
        for name in queries
        if f"`{name}`" not in README.read_text(encoding="utf-8")
    ] == []


def test_unknown_query_is_rejected(smallest):
    with pytest.raises(SystemExit):
        main(["query", "read_table", smallest])


def test_query_result_is_printed_or_written(spark, smallest, tmp_path, capsys):
    main(["query", "encounter_holdout_split", smallest])
    assert "is_test" in capsys.readouterr().out
    main(
        [
            "query",
            "encounter_holdout_split",
            smallest,
            "--output",
            f"{tmp_path}/out",
            "--format",
            "json",
        ]
    )
    encounter_ids = {
        (row["encounter_id"],) for row in read_rows(smallest, "encounters")
    }
    assert_rows(
        spark.read.json(f"{tmp_path}/out").select("encounter_id"), encounter_ids
    )


def test_query_with_root_resumes_from_previous_run(spark, smallest, tmp_path):
    for run in ("first", "second"):
        main(
            [
                "query",
                "consult_index_build",
                smallest,
                "--root",
                f"{tmp_path}/store",
                "--output",
                f"{tmp_path}/{run}",
            ]
        )
    assert (
        not spark.read.parquet(f"{tmp_path}/first").isEmpty()
        and spark.read.parquet(f"{tmp_path}/second").isEmpty()
    )
    with pytest.raises(SystemExit, match="--root"):
        main(["query", "catalog_as_of", smallest, "--root", f"{tmp_path}/store"])


def test_warehouse_jobs_print_a_report_per_delivery(spark, tmp_path, capsys):
    write_file(
        tmp_path / "landing/json/platform=a/delivered_at=2025-01-13/titles.jsonl",
        '{"show_id": "s1"}',
    )
    main(["warehouse", str(tmp_path), "stage_documents", "fact_titles"])
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(report["job"], report["n_stored"]) for report in reports] == [
        ("stage_documents", 1),
        ("fact_titles", 1),
    ]


def test_study_publishes_one_prediction_per_cohort_member(spark, smallest, tmp_path):
    CSV.write(read_table(spark, smallest, "encounters"), f"{tmp_path}/export")
    main(["study", f"{tmp_path}/export", f"{tmp_path}/out"])
    cohort_size = min(
        step.n_left
        for step in read_published(spark, f"{tmp_path}/out/funnel").collect()
    )
    assert (
        read_published(spark, f"{tmp_path}/out/predictions").dropna().count()
        == cohort_size
        > 0
    )


def test_call_plan_is_published_as_csv(spark, smallest, tmp_path):
    CSV.write(read_table(spark, smallest, "prescriptions"), f"{tmp_path}/offers")
    write_file(
        tmp_path / "register" / "doctors.json",
        json.dumps(read_rows(smallest, "doctors")),
    )
    main(["call-plan", f"{tmp_path}/offers", f"{tmp_path}/register", f"{tmp_path}/out"])
    call_plan_df = spark.read.csv(
        published_folders(spark, f"{tmp_path}/out/recommendations"), header=True
    )
    assert (
        call_plan_df.filter("call_order = 1").first().tier_description == "high volume"
    )


def test_answer_command_uses_specified_models(spark, tmp_path):
    write_file(
        tmp_path / "questions.jsonl",
        '{"request_id": 1, "patient_id": "A", "question": "Any pain?"}',
    )
    write_file(tmp_path / "files" / "A.wav", b"")
    write_file(tmp_path / "files" / "A.txt", "No pain.")
    paths = [
        f"{tmp_path}/{name}" for name in ("questions.jsonl", "files", "files", "out")
    ]
    main(["answer", *paths, "--models", "quadrel.plans.consultation.models:STAND_INS"])
    [answer] = read_published(spark, f"{tmp_path}/out/answers").collect()
    assert answer.status == "answered" and "No pain." in answer.response
