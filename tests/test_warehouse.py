"""Tests for staging loads, fact loads and end-to-end runs on small deliveries. All corrupt records are synthetic."""

import json
import os
import random
from datetime import UTC, datetime

import pytest

from quadrel.frames import create_literal_df
from quadrel.operators.constraints import ConstraintError
from quadrel.plans.warehouse import queries
from quadrel.plans.warehouse.dashboard import compute_platform_metrics
from quadrel.plans.warehouse.deliveries import get_reject_folders
from quadrel.plans.warehouse.facts import FactTable, StaleLoadError
from quadrel.plans.warehouse.kpis import kpi_summary
from quadrel.plans.warehouse.runner import Warehouse
from quadrel.plans.warehouse.specs import SpecError, read_spec
from tests.support import slow
from tests.support.compare import assert_fact_rows, assert_rows, get_physical_plan
from tests.support.data import read_rows, write_file, write_tables
from tests.support.landing import (
    LandingZone,
    to_csv_text,
    copy_jobs_with_overrides,
    inject_commit_failure,
    title,
    week,
)
from tests.support.slow import OPEN_END_DATE


@pytest.fixture
def land(tmp_path):
    return LandingZone(tmp_path)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


class TestStaging:
    def staged(self, warehouse, job="stage_csv"):
        return (
            warehouse.stage_tables(job)
            .current()
            .select("platform", "show_id", "title", "load_timestamp")
        )

    def test_deduplicates_rows_and_rejects_missing_keys(self, spark, warehouse, land):
        duplicates_after_cast = [
            title("s1", 'A "b",\nc', release_year=year) for year in ("2020", "02020")
        ]
        land.csv(
            "a", week(1), *duplicates_after_cast, title(None, "lost"), title("", "lost")
        )
        [report] = warehouse.run("stage_csv")
        assert report.status == "loaded"
        assert (
            report.n_rows,
            report.n_repeats,
            report.n_rejected,
            report.n_stored,
        ) == (4, 2, 1, 1)
        assert_rows(self.staged(warehouse), [("a", "s1", 'A "b",\nc', week(1))])
        rejects_df = spark.read.csv(
            warehouse.stage_tables("stage_csv").published_folders("rejects"),
            header=True,
        )
        assert_rows(rejects_df.select("platform", "title"), [("a", "lost")])

    def test_refused_or_late_delivery_leaves_current_table_unchanged(
        self, warehouse, land
    ):
        land.csv("a", week(1), title("s1", "kept"))
        warehouse.run("stage_csv")
        land.csv("a", week(0), title("s1", "late"))
        land.csv("a", week(2), title("s1", "one"), title("s1", "other"))
        land.csv("a", week(3), title("s1", "fine"), title(None, duration_min="94 min"))
        land.csv("a", week(4))
        land.csv("b", week(2), title("s1", "own key"))
        assert [
            (report.status, report.reason) for report in warehouse.run("stage_csv")
        ] == [
            ("loaded", None),
            ("refused", "differing records share a key"),
            ("refused", "records do not fit the schema"),
            ("refused", "no records"),
            ("loaded", None),
        ]
        assert_rows(
            self.staged(warehouse),
            [("a", "s1", "kept", week(1)), ("b", "s1", "own key", week(2))],
        )
        assert warehouse.run("stage_csv") == []

    def test_refuses_delivery_with_extra_delimiter_or_truncated_row(
        self, warehouse, tmp_path
    ):
        row_prefix = "s1" + "," * (len(slow.FIELDS) - 1)
        for day, row in enumerate(
            [f"{row_prefix}fine\n", f"{row_prefix}stray, comma", "s1,Movie,cut o"], 1
        ):
            folder = tmp_path / f"landing/csv/platform=a/delivered_at=2025-01-0{day}"
            write_file(folder / "titles.csv", f"{','.join(slow.FIELDS)}\n{row}\n")
        assert [report.status for report in warehouse.run("stage_csv")] == [
            "loaded",
            "refused",
            "refused",
        ]

    def test_delivery_with_only_rejected_rows_empties_table(self, warehouse, land):
        land.csv("a", week(1), title("s1"))
        land.csv("a", week(2), title(None, "keyless"))
        warehouse.run("stage_csv")
        assert_rows(self.staged(warehouse), [])

    def test_rejects_accumulate_across_runs_including_refused_deliveries(
        self, warehouse, land
    ):
        tables = warehouse.stage_tables("stage_csv")
        assert_rows(tables.rejects(), [])
        for week_num, record in enumerate(
            [title(None, 'a "b",\nc'), title("s1"), title(None, "d", release_year="x")]
        ):
            land.csv("a", week(week_num), record)
            tables.load()
        expected = [("a", week(0), 'a "b",\nc'), ("a", week(2), "d")]
        assert_rows(
            tables.rejects().select("platform", "delivered_at", "title"), expected
        )

    def test_commit_failure_preserves_staged_documents_and_collection(
        self, spark, warehouse, land, monkeypatch
    ):
        land.json(
            "d",
            week(1),
            title("", "empty key", _id=7),
            title("s1", 1984),
            title(None, "keyless"),
        )
        land.json("d", week(2), title("s1"), '{"show_id": "cut off')
        assert [report.status for report in warehouse.run("stage_documents")] == [
            "loaded",
            "refused",
        ]
        land.json("d", week(3), title("s9"))
        inject_commit_failure(monkeypatch, "stage")
        with pytest.raises(InterruptedError):
            warehouse.run("stage_documents")
        assert_rows(
            self.staged(warehouse, "stage_documents"),
            [("d", "", "empty key", week(1)), ("d", "s1", "1984", week(1))],
        )
        collection_df = spark.read.json(
            warehouse.stage_tables("stage_documents").published_folders("collections")
        )
        assert_rows(
            collection_df.select("show_id", "director"), [("", None), ("s1", None)]
        )

    def test_multi_line_job_reads_json_array_files(self, spark, land, tmp_path):
        warehouse = Warehouse(
            spark,
            str(tmp_path),
            copy_jobs_with_overrides(tmp_path, "stage_documents", multi_line=True),
        )
        json_text = json.dumps(
            [title("s1", "one\ntwo"), title("s2", 7, release_year=2020)], indent=2
        )
        land.json("d", week(1), json_text)
        land.json("d", week(2), json_text[:-1])
        assert [report.status for report in warehouse.run("stage_documents")] == [
            "loaded",
            "refused",
        ]
        expected = [("d", "s1", "one\ntwo", week(1)), ("d", "s2", "7", week(1))]
        assert_rows(self.staged(warehouse, "stage_documents"), expected)

    def test_skips_empty_folder_and_loads_late_arriving_files(
        self, warehouse, tmp_path
    ):
        folder = tmp_path / "landing/csv/platform=a/delivered_at=2025-01-01"
        delivered_at = datetime(2025, 1, 1)
        folder.mkdir(parents=True)
        assert warehouse.run("stage_csv") == []
        for part in (1, 2):
            write_file(
                folder / f"part [{part}].csv",
                to_csv_text(title(f"s{part}"), title(None, f"lost {part}")),
            )
            assert [
                (report.status, report.n_stored)
                for report in warehouse.run("stage_csv")
            ] == [("loaded", part)]
        assert warehouse.run("stage_csv") == []
        write_file(folder / "clash.csv", to_csv_text(title("s1", "other")))
        assert [report.status for report in warehouse.run("stage_csv")] == ["refused"]
        assert_rows(
            self.staged(warehouse),
            [("a", "s1", None, delivered_at), ("a", "s2", None, delivered_at)],
        )
        assert_rows(
            warehouse.stage_tables("stage_csv").rejects().select("title"),
            [("lost 1",), ("lost 2",)],
        )

    def test_reads_files_with_different_column_order_and_line_endings(
        self, warehouse, tmp_path
    ):
        folder = tmp_path / "landing/csv/platform=a/delivered_at=2025-01-01"
        multiline_title = "a\r\nb\nc\rd"
        write_file(
            folder / "1.csv", to_csv_text(title("s1", multiline_title), row_end="\r\n")
        )
        write_file(
            folder / "2.csv",
            to_csv_text(
                title("s2", multiline_title),
                fields=[*slow.FIELDS][::-1],
                row_end="\r\n",
            ),
        )
        write_file(folder / "3.csv", to_csv_text(title("s3", multiline_title)))
        warehouse.run("stage_csv")
        staged_df = (
            warehouse.stage_tables("stage_csv")
            .current()
            .select("show_id", "title", "description")
        )
        assert_rows(
            staged_df, [(key, multiline_title, None) for key in ("s1", "s2", "s3")]
        )

    def test_unreadable_delivery_is_reported_without_blocking_others(
        self, warehouse, land, tmp_path
    ):
        folder = tmp_path / "landing/csv/platform=b/delivered_at=2025-01-01"
        write_file(folder / "titles.csv.gz", "not compressed")
        land.csv("a", week(1), title("s1", "fine"))
        assert [(r.platform, r.status) for r in warehouse.run("stage_csv")] == [
            ("a", "loaded"),
            ("b", "failed"),
        ]
        assert [(r.platform, r.status) for r in warehouse.run("stage_csv")] == [
            ("b", "failed")
        ]
        assert_rows(self.staged(warehouse), [("a", "s1", "fine", week(1))])

    def test_newer_delivery_overwrites_collection_and_ignores_blank_lines(
        self, spark, warehouse, land
    ):
        land.json("d", week(1), title("s1", "old"), title("s2", "gone"))
        land.json("d", week(2), title("s1", "new"), "", " ", "")
        land.json("e", week(1), title("s1", "other"))
        assert {report.status for report in warehouse.run("stage_documents")} == {
            "loaded"
        }
        tables = warehouse.stage_tables("stage_documents")
        for collection_df in (
            tables.collection(),
            spark.read.json(tables.published_folders("collections")),
        ):
            assert_rows(collection_df.select("title"), [("new",), ("other",)])
            assert collection_df.select("_id").distinct().count() == 2

    @pytest.mark.parametrize(
        ("job", "path"), [("stage_csv", "in/titles.csv"), ("stage_documents", "in")]
    )
    def test_spec_supports_unpartitioned_input_and_custom_rejects_path(
        self, spark, tmp_path, job, path
    ):
        records = [title("s1", "plain"), title(None, "lost")]
        input_file = tmp_path / "in/titles.csv"
        write_file(
            input_file,
            (
                to_csv_text(*records)
                if job == "stage_csv"
                else "\n".join(map(json.dumps, records))
            ),
        )
        os.utime(input_file, (0, week(1).replace(tzinfo=UTC).timestamp()))
        jobs_dir = copy_jobs_with_overrides(
            tmp_path,
            job,
            input_path=path,
            platform="p",
            rejects_path=f"{tmp_path}/returned",
        )
        warehouse = Warehouse(spark, str(tmp_path), jobs_dir)
        assert [
            report.status for report in warehouse.run(job) + warehouse.run(job)
        ] == ["loaded"]
        assert_rows(self.staged(warehouse, job), [("p", "s1", "plain", week(1))])
        assert [
            "lost" in file.read_text()
            for file in (tmp_path / "returned").rglob("*.csv")
        ] == [True]

    def test_rejects_export_rerun_publishes_only_latest_files(self, spark, tmp_path):
        for run_num, platforms in enumerate(["ab", "bc"]):
            rows = [
                {"platform": name, "delivered_at": week(1), "title": f"run {run_num}"}
                for name in platforms
            ]
            data_dir = write_tables(tmp_path / f"data-{run_num}", catalog_rows=rows)
            assert (
                queries.stage_rejects_export(spark, data_dir, f"{tmp_path}/out").count()
                == 2
            )
        folders = get_reject_folders(spark, f"{tmp_path}/out")
        assert list(folders) == ["b", "c"]
        assert_rows(
            spark.read.csv(list(folders.values()), header=True).select("title"),
            [("run 1",)] * 2,
        )


class TestFactTable:
    FIRST = {"a": 1, "b": 1, "c": None, "d": 1}
    SECOND = {"a": 1, "b": 2, "c": None, "e": 1}

    @pytest.fixture
    def facts(self, spark, tmp_path):
        return FactTable(
            spark,
            str(tmp_path),
            read_spec("fact_titles"),
            dict(self.staged(spark, {}).dtypes),
        )

    def staged(self, spark, values):
        return create_literal_df(
            spark,
            [(key, "p", value) for key, value in values.items()],
            "stage_sk string, platform string, n int",
        )

    def versions(self, facts):
        return facts.read().select(
            "stage_sk", "n", "update_timestamp", "effective_from", "effective_to"
        )

    def test_scd2_expires_only_changed_rows(self, spark, facts):
        for week_num, values in enumerate([self.FIRST, self.SECOND, self.SECOND], 1):
            facts.scd2_load(self.staged(spark, values), week(week_num))
        unchanged = [
            (key, self.FIRST[key], week(1), week(1), OPEN_END_DATE) for key in "acd"
        ]
        inserted = [
            (key, self.SECOND[key], week(2), week(2), OPEN_END_DATE) for key in "be"
        ]
        assert_rows(
            self.versions(facts),
            [*unchanged, ("b", 1, week(1), week(1), week(2)), *inserted],
        )

    def test_scd1_drops_history_and_keys_missing_from_source(self, spark, facts):
        facts.scd2_load(self.staged(spark, self.FIRST), week(1))
        facts.scd2_load(self.staged(spark, {"a": 5}), week(2))
        facts.scd1_load(self.staged(spark, self.SECOND), week(3))
        assert_rows(
            self.versions(facts),
            [(*item, week(3), week(3), OPEN_END_DATE) for item in self.SECOND.items()],
        )

    def test_stale_timestamps_and_invalid_keys_raise_without_modifying_table(
        self, spark, facts
    ):
        facts.scd2_load(self.staged(spark, {"a": 1}), week(1))
        with pytest.raises(StaleLoadError):
            facts.scd2_load(self.staged(spark, {"a": 2}), week(1))
        duplicate_key_df = self.staged(spark, {"a": 2}).union(
            self.staged(spark, {"a": 3})
        )
        for load in (facts.scd1_load, facts.scd2_load):
            for invalid_df in (self.staged(spark, {None: 1}), duplicate_key_df):
                with pytest.raises(ConstraintError):
                    load(invalid_df, week(2))
        assert_rows(self.versions(facts), [("a", 1, week(1), week(1), OPEN_END_DATE)])

    def test_reads_last_load_time_from_manifest_after_merge(
        self, spark, facts, monkeypatch
    ):
        facts.scd2_load(self.staged(spark, self.FIRST), week(1))
        facts.scd2_load(self.staged(spark, self.SECOND), week(2))
        monkeypatch.delattr(FactTable, "_versions")
        facts.scd2_load(self.staged(spark, self.FIRST), week(3))
        assert facts.last_loads() == {"p": week(3)}

    def test_uses_single_scan_regardless_of_platform_count(self, spark, tmp_path):
        titles = [
            {"platform": f"p{n}", "stage_sk": "k", "load_timestamp": week(1)}
            for n in range(1_500)
        ]
        data_dir = write_tables(tmp_path, stage_titles=titles)
        assert (
            get_physical_plan(queries._prepare_fact_load(spark, data_dir)[0]).count(
                "Location:"
            )
            == 1
        )
        assert queries.fact_scd2_initial_load(spark, data_dir).count() == 1_500

    def test_scd2_merge_matches_row_by_row_reference(self, spark, data_dir):
        expected = slow.merge_staged_titles_next_day(
            read_rows(data_dir, "title_history"), read_rows(data_dir, "stage_titles")
        )
        assert_fact_rows(queries.fact_scd2_merge(spark, data_dir), expected)


class TestWholeRuns:
    def land_at_random(self, land, seed, weeks):
        """Write random deliveries to the landing zone.

        Keys and values have low cardinality, so titles are dropped, re-added, reverted and tied across the two feeds.
        """
        rng = random.Random(seed)
        for delivered_at in map(week, weeks):
            for write, platform in [(land.csv, "a"), (land.csv, "b"), (land.json, "b")]:
                if rng.random() < 0.7:
                    show_ids = rng.sample(["s1", "s2", "s3"], rng.randint(1, 3))
                    write(
                        platform,
                        delivered_at,
                        *(
                            title(key, rng.choice(["x", "x", "y", None]))
                            for key in show_ids
                        ),
                    )

    @pytest.mark.parametrize("seed", [0, 1])
    def test_backlog_load_produces_same_history_as_sequential_loads(
        self, spark, warehouse, land, seed
    ):
        for weeks in (range(4), range(4, 6)):
            self.land_at_random(land, seed + weeks.start, weeks)
            warehouse.run_all()
            assert_fact_rows(warehouse.fact_table().read(), land.expected_history())
        summary_df = warehouse.consumption_table()
        assert summary_df.groupBy().sum("total_titles").first()[0] == len(
            land.expected_history()
        )

    @pytest.mark.parametrize("layer", ["stage", "processed", "consumption"])
    def test_restart_after_commit_failure_loads_exactly_once(
        self, warehouse, land, monkeypatch, layer
    ):
        land.csv("a", week(1), title("s1", "x"))
        land.csv("a", week(2), title("s1", "y"))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_commit_failure(patch, layer)
            warehouse.run_all()
        warehouse.run_all()
        assert warehouse.run_all() == []
        assert_fact_rows(warehouse.fact_table().read(), land.expected_history())

    def test_title_matching_any_open_version_is_unchanged(
        self, spark, warehouse, land, tmp_path
    ):
        def make_version(key, name, ts):
            return (
                slow.md5_key(key),
                slow.md5_key("s1"),
                "a",
                None,
                name,
                *[None] * 10,
                ts,
                ts,
                OPEN_END_DATE,
            )

        history = [make_version("1", "x", week(0)), make_version("2", "y", week(1))]
        facts = warehouse.fact_table()
        spark.createDataFrame(history, facts.read().schema).write.parquet(
            f"{tmp_path}/history"
        )
        facts.adopt(f"{tmp_path}/history")
        for week_num, name in enumerate(["too late", "x", "y", "z", "x"], 1):
            land.csv("a", week(week_num), title("s1", name))
        results = [
            (report.status, report.n_stored)
            for report in warehouse.run_all()
            if report.job == "fact_titles"
        ]
        assert results == [
            ("skipped", 0),
            ("loaded", 0),
            ("loaded", 0),
            ("loaded", 1),
            ("loaded", 1),
        ]
        assert_fact_rows(
            facts.read(),
            slow.replay_deliveries(
                history, slow.get_accepted_deliveries(land.rows, slow.typed_csv_row)
            ),
        )

    def test_late_delivery_is_reported_as_skipped_only_once(self, warehouse, land):
        land.csv("a", week(2), title("s1", "current"))
        warehouse.run_all()
        land.csv("a", week(1), title("s1", "late"))
        assert [report.status for report in warehouse.run_all()] == [
            "loaded",
            "skipped",
        ]
        assert warehouse.run("fact_titles") == []

    def test_scd1_job_keeps_only_latest_deliveries(self, spark, land, tmp_path):
        warehouse = Warehouse(
            spark,
            str(tmp_path),
            copy_jobs_with_overrides(tmp_path, "fact_titles", scd_type=1),
        )
        land.csv("a", week(1), title("s1", "gone"))
        land.csv("a", week(2), title("s2", "new"))
        land.json("d", week(1), title("s2", "other"))
        warehouse.run_all()
        assert_rows(
            warehouse.fact_table().read().select("platform", "title"),
            [("a", "new"), ("d", "other")],
        )
        assert warehouse.run("fact_titles") == []

    def test_fact_job_joins_stage_and_lookup_tables(self, spark, land, tmp_path):
        overrides = {
            "stage_jobs": ["stage_csv"],
            "lookup_jobs": ["stage_documents"],
            "unique_keys": ["show_id"],
        }
        jobs_dir = copy_jobs_with_overrides(
            tmp_path, "fact_titles", sql_file="joined.sql", **overrides
        )
        join_sql = "SELECT show_id, s.title, d.rating, s.load_timestamp FROM {stage} s JOIN {stage_documents} d"
        write_file(jobs_dir / "joined.sql", f"{join_sql} USING (show_id)")
        land.json("ratings", week(0), title("s1", rating="PG"))
        land.csv("a", week(1), title("s1", "x"), title("s2", "unrated"))
        land.csv("a", week(2), title("s1", "y"))
        warehouse = Warehouse(spark, str(tmp_path), jobs_dir)
        warehouse.run_all()
        versions_df = (
            warehouse.fact_table().read().select("title", "rating", "effective_to")
        )
        assert_rows(versions_df, [("x", "PG", week(2)), ("y", "PG", OPEN_END_DATE)])

    def test_view_job_materialises_query_and_refreshes_on_each_run(
        self, spark, land, tmp_path
    ):
        jobs_dir = copy_jobs_with_overrides(tmp_path, "fact_titles")
        spec = {
            "run_layer": "consumption",
            "fact_job": "fact_titles",
            "sql_file": "names.sql",
            "target_table": "names",
        }
        write_file(jobs_dir / "names.json", json.dumps(spec))
        write_file(
            jobs_dir / "names.sql",
            "SELECT title, count(*) AS n_versions FROM {facts} GROUP BY title",
        )
        warehouse = Warehouse(spark, str(tmp_path), jobs_dir)
        with pytest.raises(FileNotFoundError):
            warehouse.consumption_table("names")
        assert warehouse.run("names") == []
        assert_rows(warehouse.consumption_table("names"), [])
        land.csv("a", week(1), title("s1", "x"), title("s2", "x"))
        warehouse.run_all()
        assert_rows(warehouse.consumption_table("names"), [("x", 2)])


@pytest.mark.parametrize(
    ("job", "change"),
    [
        ("stage_csv", {"run_layer": "gold"}),
        ("stage_csv", {"source_type": "xml"}),
        ("stage_csv", {"unique_keys": []}),
        ("stage_csv", {"unique_keys": ["undeclared"]}),
        ("stage_csv", {"schema_path": "absent.csv"}),
        ("fact_titles", {"run_layer": "consumption", "fact_job": "stage_csv"}),
        ("fact_titles", {"scd_type": 3}),
        ("fact_titles", {"stage_jobs": ["absent"]}),
        ("fact_titles", {"stage_jobs": ["fact_titles"]}),
    ],
)
def test_invalid_spec_raises_spec_error(tmp_path, job, change):
    with pytest.raises(SpecError):
        read_spec(job, copy_jobs_with_overrides(tmp_path, job, **change))


def test_dashboard_sums_distinct_counts_and_averages_group_means(spark):
    movies = [
        ("a", datetime(2021, month, 9), 2020, "Movie", minutes, None, "D", None)
        for month, minutes in [(1, 60), (2, 120), (2, 120)]
    ]
    schema = """platform string, date_added timestamp_ntz, release_year int, show_type string,
        duration_min int, num_seasons int, director string, country string"""
    assert_rows(
        compute_platform_metrics(kpi_summary(create_literal_df(spark, movies, schema))),
        [("a", 3, 3, 0, 90.0, None, 2, 0)],
    )
