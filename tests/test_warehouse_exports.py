"""Test export jobs: caller-supplied timestamps, SQL over full stage tables, and collections. All data is synthetic."""

import json
import os
from math import inf

import pytest

from quadrel.plans.warehouse.runner import Warehouse
from quadrel.plans.warehouse.specs import BUNDLED_JOBS_DIR, SpecError
from quadrel.sources.tables import SCHEMAS
from tests.support.compare import assert_rows
from tests.support.data import write_file
from tests.support.landing import (
    LandingZone,
    to_csv_text,
    inject_commit_failure,
    title,
    week,
)
from tests.support.slow import FIELDS, OPEN_END_DATE


class TestSharedDirectors:
    @pytest.fixture
    def warehouse(self, spark, tmp_path):
        return Warehouse(spark, str(tmp_path), BUNDLED_JOBS_DIR / "directors")

    @pytest.fixture
    def export(self, tmp_path):
        def write_export(platform: str, directors: str, **fields):
            titles = [
                title(f"s{index}", director=name, **fields)
                for index, name in enumerate(directors)
            ]
            write_file(tmp_path / "exports" / platform, to_csv_text(*titles))
            return tmp_path / "exports" / platform

        return write_export

    def versions(self, warehouse):
        return (
            warehouse.fact_table("shared_directors")
            .read()
            .drop("director_sk", "update_timestamp")
        )

    def test_preserves_history_after_rejected_export_commit_failure_and_rerun(
        self, warehouse, export, monkeypatch
    ):
        export("amberfen", "AABC")
        export("bluewick", "ABD")
        warehouse.run_all("shared_directors", week(1))
        export("amberfen", "AD")
        export("bluewick", "C", release_year="soon")
        assert [report.status for report in warehouse.run("bluewick", week(2))] == [
            "refused"
        ]
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_commit_failure(patch, "processed")
            warehouse.run_all("shared_directors", week(2))
        unchanged_row = ("B", 1, 1, week(1), OPEN_END_DATE)
        assert_rows(
            self.versions(warehouse),
            [("A", 2, 1, week(1), OPEN_END_DATE), unchanged_row],
        )
        reports = [
            report
            for _ in range(2)
            for report in warehouse.run_all("shared_directors", week(2))
        ]
        assert [(report.status, report.n_stored) for report in reports] == [
            ("loaded", 2),
            ("skipped", 0),
        ]
        changed_rows = [
            ("A", 2, 1, week(1), week(2)),
            ("A", 1, 1, week(2), OPEN_END_DATE),
            ("D", 1, 1, week(2), OPEN_END_DATE),
        ]
        assert_rows(self.versions(warehouse), [*changed_rows, unchanged_row])

    def test_missing_export_raises_file_not_found(self, warehouse):
        with pytest.raises(FileNotFoundError, match="exports/amberfen"):
            warehouse.run("amberfen", week(1))

    def test_restored_export_with_older_mtime_is_loaded_once(self, warehouse, export):
        for directors, mtime in [("new", 2_000), ("old", 1_000)]:
            os.utime(export("amberfen", directors), (0, mtime))
            assert [
                report.status
                for report in warehouse.run("amberfen") + warehouse.run("amberfen")
            ] == ["loaded"]
        assert_rows(
            warehouse.stage_tables("amberfen").current().select("director"), zip("old")
        )


def test_mart_accepts_extreme_values_rejects_incomplete_keys_and_is_overwritten_on_rerun(
    spark, tmp_path
):
    def write_prescriptions(*records: dict) -> None:
        rows = [
            {"row_id": 2**62 + index, "drug_name": "x", **record}
            for index, record in enumerate(records)
        ]
        write_file(
            tmp_path / "exports/prescriptions/all.csv",
            to_csv_text(*rows, fields=SCHEMAS["prescriptions"]),
        )

    warehouse = Warehouse(spark, str(tmp_path), BUNDLED_JOBS_DIR / "prescribing")
    write_file(
        tmp_path / "exports/doctors",
        json.dumps({"doctor_id": 2**40, "specialty": "eyes"}),
    )
    prescribed = {
        "doctor_id": 2**40,
        "prescribed": "Yes",
        "age": 2**31 - 1,
        "average_cost_eur": -inf,
    }
    write_prescriptions(
        prescribed,
        prescribed,
        {"doctor_id": 5, "efficacy_rating": "NaN"},
        {"doctor_id": None},
        {**prescribed, "drug_name": ""},
    )
    warehouse.run_all("doctor_drugs", week(1))
    assert_rows(
        warehouse.consumption_table("specialty_drugs"),
        [("eyes", "x", 1, 2, 2), (None, "x", 1, 1, 0)],
    )
    rejected_df = warehouse.stage_tables("prescriptions").rejects()
    assert_rows(
        rejected_df.select("row_id", "average_cost_eur"),
        [(2**62 + 3, None), (2**62 + 4, -inf)],
    )
    write_prescriptions({"doctor_id": 6}, {"doctor_id": None})
    warehouse.run_all("doctor_drugs", week(2))
    returned_df = spark.read.csv(
        f"{tmp_path}/returned/prescriptions", header=True
    ).sort("run", "row_id")
    assert [int(row.row_id) - 2**62 for row in returned_df.collect()] == [3, 4, 1]
    assert_rows(warehouse.consumption_table("specialty_drugs"), [(None, "x", 1, 1, 0)])
    assert_rows(
        warehouse.fact_table("doctor_drugs")
        .read()
        .select("doctor_id", "update_timestamp"),
        [(6, week(2))],
    )


def test_collection_lookup_by_name_returns_latest_accepted_delivery(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    landing_zone = LandingZone(tmp_path)
    landing_zone.json("d", week(1), title("s1", " a "), title("s2", ""))
    landing_zone.json("other", week(1), title("s3"))
    landing_zone.json("d", week(2), title("s1", "one"), title("s1", "another"))
    landing_zone.json("d", week(3), title(None, "keyless"))
    initial_rows = [("s1", " a "), ("s2", "")]
    for week_number, expected in enumerate([[], initial_rows, initial_rows, []]):
        warehouse.run("stage_documents", week(week_number))
        assert_rows(
            warehouse.collection("d_titles").select("show_id", "title"), expected
        )
    assert warehouse.collection("other_titles").first().asDict() == {
        **dict.fromkeys(FIELDS),
        "show_id": "s3",
    }
    with pytest.raises(SpecError):
        warehouse.collection("unknown")
