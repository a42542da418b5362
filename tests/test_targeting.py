"""Full-table tests of propensity models, tiers and the call plan against NumPy references and the test split."""

import csv
import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from quadrel.plans.targeting import plain_sql, queries
from quadrel.plans.targeting.call_plan import export_call_plan
from quadrel.plans.targeting.propensity import Propensity
from quadrel.plans.targeting.segments import TIER_DESCRIPTIONS
from quadrel.sources.formats import CSV
from quadrel.sources.stored import published_folders, read_published
from quadrel.sources.tables import read_table
from tests.support import slow
from tests.support.compare import assert_rows
from tests.support.data import connect_duckdb, read_rows, write_file, write_tables

MODEL_QUERIES = [
    queries.propensity_logistic,
    queries.propensity_boosted_trees,
    queries.propensity_tree_sweep,
    queries.propensity_feature_importance,
    queries.propensity_model_comparison,
    queries.propensity_class_report,
    queries.top_doctors_per_tier,
]
REGISTER_QUERIES = [
    queries.doctor_segmentation,
    queries.doctor_tier_profile,
    queries.doctor_choose_tier_count,
    queries.doctor_pca_projection,
    queries.doctor_tier_map,
    queries.doctor_silhouette,
]


class EncodedDoctors:
    """Encoded doctor features for a data directory, sorted by doctor ID, with each feature's ANOVA F-score."""

    def __init__(self, data_dir: str):
        encoded_pdf = (
            connect_duckdb(data_dir).execute(plain_sql.DOCTOR_FEATURE_ENCODING).df()
        )
        index_cols = ["doctor_id", "is_test", "high_prescriber"]
        self.x = encoded_pdf.pivot(
            index=index_cols, columns="feature", values="amount"
        ).fillna(0)
        self.ids, self.is_test, self.y = (
            self.x.index.get_level_values(level).to_numpy() for level in range(3)
        )
        x_train = self.x[~self.is_test]
        class_means = x_train.groupby(level="high_prescriber").transform("mean")
        ss_within = ((x_train - class_means) ** 2).sum()
        self.f_scores = ((class_means - x_train.mean()) ** 2).sum() / (
            ss_within / (len(x_train) - 2)
        )
        self.by_f_score = sorted(
            self.x, key=lambda name: (-float(f"{self.f_scores[name]:.9g}"), name)
        )


def index_by_doctor(df):
    return df.toPandas().set_index("doctor_id").sort_index()


def compute_classification_metrics(test_pdf, pos_label: int = 1) -> tuple:
    """Return (accuracy, precision, recall, F1, ROC AUC), with precision, recall and F1 computed for `pos_label`."""
    actual = test_pdf["high_prescriber"] == pos_label
    predicted = (test_pdf["probability"] > 0.5) == pos_label
    tp = (actual & predicted).sum()
    class_metrics = (
        tp / max(predicted.sum(), 1),
        tp / actual.sum(),
        2 * tp / (predicted.sum() + actual.sum()),
    )
    auc = slow.compute_auc(test_pdf["high_prescriber"], test_pdf["probability"])
    return tuple(map(float, [(actual == predicted).mean(), *class_metrics, auc]))


def compute_centroid_distances(points: np.ndarray, tiers: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[tiers == tier].mean(axis=0) for tier in range(tiers.max() + 1)]
    )
    return np.linalg.norm(points[:, None] - centroids, axis=2)


@pytest.fixture(scope="module")
def doctors(given):
    return EncodedDoctors(given)


@pytest.fixture(scope="module")
def boosted(spark, given):
    return index_by_doctor(queries.propensity_boosted_trees(spark, given))


@pytest.fixture(scope="module")
def tiers(spark, given):
    return index_by_doctor(queries.doctor_segmentation(spark, given))["tier"]


@pytest.fixture(scope="module")
def ranked(boosted, tiers):
    """Return (tier, probability, doctor_id) for doctors with both a tier and a score, sorted by call priority."""
    joined_pdf = boosted.join(tiers, how="inner")
    rows = zip(
        joined_pdf["tier"].tolist(),
        joined_pdf["probability"].tolist(),
        joined_pdf.index.tolist(),
    )
    return sorted(rows, key=lambda row: (-row[0], -row[1], row[2]))


class TestPropensity:
    def test_feature_selection(self, spark, filled_dir):
        doctors = EncodedDoctors(filled_dir)
        expected = [
            (name, float(score), name in doctors.by_f_score[:15])
            for name, score in doctors.f_scores.items()
        ]
        assert_rows(queries.doctor_feature_selection(spark, filled_dir), expected)

    def test_logistic_regression_matches_regularised_reference_fit(
        self, spark, filled_dir
    ):
        doctors = EncodedDoctors(filled_dir)
        x = doctors.x[doctors.by_f_score[:15]].to_numpy()
        is_train = ~doctors.is_test
        weights = (is_train.sum() / (2 * np.bincount(doctors.y[is_train])))[doctors.y]
        coefficients, _, _ = slow.fit_logit(
            x[is_train], doctors.y[is_train], weights[is_train], penalty=1
        )
        scores_pdf = index_by_doctor(queries.propensity_logistic(spark, filled_dir))
        expected = 1 / (1 + np.exp(-coefficients[0] - x @ coefficients[1:]))
        np.testing.assert_allclose(scores_pdf["probability"], expected, rtol=1e-7)
        np.testing.assert_allclose(
            scores_pdf["class_weight"], np.where(is_train, weights, np.nan)
        )

    def test_boosted_trees_outperform_base_rate_and_trust_only_baselines(
        self, doctors, boosted
    ):
        proba = boosted["probability"].to_numpy()
        is_train = ~doctors.is_test
        assert boosted.index.tolist() == doctors.ids.tolist()
        assert (boosted["predicted"] == (proba > 0.5)).all()
        losses = [
            -np.log(np.where(doctors.y, p, 1 - p))[is_train].mean()
            for p in (proba, doctors.y[is_train].mean())
        ]
        assert losses[0] < losses[1]
        for split_mask in (is_train, ~is_train):
            baseline_auc = slow.compute_auc(
                doctors.y[split_mask], doctors.x["trust_in_pharma"][split_mask]
            )
            assert (
                slow.compute_auc(doctors.y[split_mask], proba[split_mask])
                > baseline_auc
            )

    def test_tree_count_sweep_starts_at_tuned_model(
        self, spark, given, doctors, boosted
    ):
        sweep = queries.propensity_tree_sweep(spark, given).collect()
        test_pdf = boosted[doctors.is_test]
        positive_rate = test_pdf["high_prescriber"].mean()
        assert [row.n_trees for row in sweep] == list(range(20, 31))
        assert sweep[0][1:4] == (
            len(boosted) - len(test_pdf),
            len(test_pdf),
            test_pdf.eval("predicted == high_prescriber").sum(),
        )
        assert min(row.accuracy for row in sweep) > max(
            positive_rate, 1 - positive_rate
        )
        refitted_df = Propensity(
            queries.doctor_feature_table(spark, given)
        ).boosted_scores(n_trees=30)
        assert (
            sweep[-1].n_correct
            == refitted_df.where("is_test AND predicted = high_prescriber").count()
        )

    def test_most_important_features_overlap_top_f_score_features(
        self, spark, given, doctors
    ):
        ranks, names, importances = zip(
            *queries.propensity_feature_importance(spark, given).collect()
        )
        assert ranks == (1, 2, 3, 4, 5)
        assert (
            list(importances) == sorted(importances, reverse=True)
            and 0 < sum(importances) <= 1 + 1e-12
        )
        assert len(set(names) & set(doctors.by_f_score[:10])) >= 2

    def test_model_comparison_uses_test_split(
        self, spark, given, boosted, tmp_path, monkeypatch
    ):
        captured = {}
        original_boosted_scores = Propensity.boosted_scores

        def capture_boosted_scores(propensity, **params):
            return captured.setdefault(
                params.get("n_trees"), original_boosted_scores(propensity, **params)
            )

        monkeypatch.setattr(Propensity, "boosted_scores", capture_boosted_scores)
        comparison_df = queries.propensity_model_comparison(spark, given, str(tmp_path))
        metrics_by_model = {row.model_name: row for row in comparison_df.collect()}
        logistic = index_by_doctor(queries.propensity_logistic(spark, given))
        untuned = index_by_doctor(captured[100])
        scores_by_model = {
            "logistic": logistic,
            "boosted": boosted,
            "boosted_untuned": untuned,
        }
        test_scores = {
            name: pdf.query("is_test") for name, pdf in scores_by_model.items()
        }
        expected = [
            (name, len(pdf), *compute_classification_metrics(pdf))
            for name, pdf in test_scores.items()
        ]
        assert_rows([row[:-1] for row in metrics_by_model.values()], expected)
        per_class_df = read_published(spark, f"{tmp_path}/class_reports").where(
            "report_line IN ('0', '1')"
        )
        expected = [
            (name, str(label), *compute_classification_metrics(pdf, label)[1:4])
            for name, pdf in test_scores.items()
            for label in (0, 1)
        ]
        assert_rows(per_class_df.drop("n_support"), expected)
        assert [
            row.auc_rank
            for row in sorted(metrics_by_model.values(), key=lambda row: -row.roc_auc)
        ] == [1, 2, 3]

    def test_classification_report_covers_train_and_test_splits(
        self, spark, given, boosted
    ):
        report_df = queries.propensity_class_report(spark, given).where(
            "report_line = '1'"
        )
        positives = boosted.query("high_prescriber == 1").groupby("is_test")[
            "predicted"
        ]
        expected = [
            (bool(is_test), float(predicted.mean()), len(predicted))
            for is_test, predicted in positives
        ]
        assert_rows(report_df.select("is_test", "recall_score", "n_support"), expected)

    @pytest.mark.parametrize("query", MODEL_QUERIES)
    def test_single_class_input_returns_no_rows(self, spark, given, tmp_path, query):
        negative_rows = [
            {**row, "prescribed": "No"}
            for row in read_rows(given, "prescriptions")[:200]
        ]
        assert query(
            spark, write_tables(tmp_path, prescriptions=negative_rows)
        ).isEmpty()


class TestTiers:
    def test_tiers_are_low_cost_kmeans_clusters_ordered_by_volume(
        self, spark, filled_dir
    ):
        doctors_pdf, points = slow.encode_doctor_features(
            read_rows(filled_dir, "doctors")
        )
        segments_pdf = index_by_doctor(queries.doctor_segmentation(spark, filled_dir))
        tiers = segments_pdf["tier"].to_numpy()
        distances = compute_centroid_distances(points, tiers)
        assert segments_pdf.index.equals(doctors_pdf.index) and set(tiers) == {
            0,
            1,
            2,
            3,
        }
        assert (
            doctors_pdf.groupby(tiers)["prescription_volume"]
            .mean()
            .is_monotonic_increasing
        )
        np.testing.assert_allclose(
            segments_pdf["centre_distance"],
            distances[np.arange(len(tiers)), tiers],
            atol=1e-9,
        )
        assert (distances.argmin(axis=1) == tiers).mean() >= 0.99
        assert (
            segments_pdf["centre_distance"] ** 2
        ).sum() <= 1.4 * slow.compute_min_kmeans_cost(points, 4)

    def test_tier_profiles_match_pandas_aggregates(self, spark, given, tiers):
        doctors_pdf, _ = slow.encode_doctor_features(read_rows(given, "doctors"))
        numeric_cols = [
            "years_experience",
            "prescription_volume",
            "drug_price_sensitivity",
            "trust_in_pharma",
        ]
        flag_cols = [
            "practice_location",
            "hospital_affiliation",
            "received_sample",
            "attended_drug_seminar",
        ]
        expected = [
            (
                int(tier),
                len(tier_pdf),
                *tier_pdf[numeric_cols].mean(),
                *tier_pdf[flag_cols].isin(["Urban", "Yes"]).mean(),
                tier_pdf["specialty"].mode()[0],
            )
            for tier, tier_pdf in doctors_pdf.groupby(tiers)
        ]
        assert_rows(queries.doctor_tier_profile(spark, given), expected)

    def test_best_tier_count_has_highest_silhouette(self, spark, filled_dir):
        _, points = slow.encode_doctor_features(read_rows(filled_dir, "doctors"))
        candidates = index_by_doctor(
            queries.doctor_choose_tier_count(spark, filled_dir)
        )
        assert set(candidates["n_tiers"]) == {2, 3, 4, 5}
        for n_tiers, candidate in candidates.groupby("n_tiers"):
            tiers = candidate["tier"].to_numpy()
            assert set(tiers) == set(range(n_tiers))
            assert (
                compute_centroid_distances(points, tiers).argmin(axis=1) == tiers
            ).mean() >= 0.99
            np.testing.assert_allclose(
                candidate["silhouette"],
                slow.compute_silhouette_scores(points, tiers).mean(),
                atol=0.02,
            )
        assert (
            candidates["is_best"]
            == (candidates["silhouette"] == candidates["silhouette"].max())
        ).all()

    def test_silhouette_by_specialty(self, spark, filled_dir):
        doctors_pdf, points = slow.encode_doctor_features(
            read_rows(filled_dir, "doctors")
        )
        scores = slow.compute_silhouette_scores(
            points, doctors_pdf["specialty"].to_numpy()
        )
        expected = doctors_pdf.assign(score=scores).groupby("specialty")["score"]
        actual = queries.doctor_silhouette(spark, filled_dir).collect()
        assert {
            row.specialty: row.n_doctors for row in actual
        } == expected.size().to_dict()
        assert {row.specialty: row.silhouette for row in actual} == pytest.approx(
            expected.mean().to_dict(), abs=0.02
        )

    def test_pca_projection_matches_numpy_svd(self, spark, filled_dir):
        _, points = slow.encode_doctor_features(read_rows(filled_dir, "doctors"))
        centred = points - points.mean(axis=0)
        components = np.linalg.svd(centred, full_matrices=False).Vh[:2]
        components *= np.sign(
            [[component[np.abs(component).argmax()]] for component in components]
        )
        np.testing.assert_allclose(
            index_by_doctor(queries.doctor_pca_projection(spark, filled_dir)),
            centred @ components.T,
            atol=1e-9,
        )

    def test_tier_map_combines_tiers_with_pca_coordinates(self, spark, given, tiers):
        projections = queries.doctor_pca_projection(spark, given).collect()
        expected = [
            (doctor_id, int(tiers[doctor_id]), *coordinates)
            for doctor_id, *coordinates in projections
        ]
        assert_rows(queries.doctor_tier_map(spark, given), expected)

    def test_encodes_and_segments_high_cardinality_specialty(
        self, spark, given, tmp_path
    ):
        def make_rows(table: str) -> list[dict]:
            rows = [row for row in read_rows(given, table) if None not in row.values()]
            return [
                rows[n % len(rows)]
                | {"row_id": n, "doctor_id": n, "specialty": f"s{n}"}
                for n in range(7_500)
            ]

        data_dir = write_tables(
            tmp_path,
            doctors=make_rows("doctors"),
            prescriptions=make_rows("prescriptions"),
        )
        encoded = (
            queries.doctor_feature_encoding(spark, data_dir)
            .where("feature LIKE 'specialty%'")
            .collect()
        )
        assert len(encoded) > 5_000 and all(
            row.feature == f"specialty_s{row.doctor_id}" for row in encoded
        )
        first_run, rerun = (
            index_by_doctor(queries.doctor_segmentation(spark, data_dir))["tier"]
            for _ in range(2)
        )
        assert (
            len(first_run) == 7_500
            and set(first_run) == {0, 1, 2, 3}
            and first_run.equals(rerun)
        )

    def test_handles_single_doctor_input(self, spark, given, tmp_path):
        doctor = next(
            row for row in read_rows(given, "doctors") if None not in row.values()
        )
        data_dir = write_tables(tmp_path, doctors=[doctor])
        assert_rows(
            queries.doctor_segmentation(spark, data_dir),
            [(doctor["doctor_id"], 0, 0.0)],
        )
        assert_rows(
            queries.doctor_pca_projection(spark, data_dir),
            [(doctor["doctor_id"], 0.0, 0.0)],
        )
        assert_rows(
            queries.doctor_silhouette(spark, data_dir), [(doctor["specialty"], 1, None)]
        )
        assert_rows(queries.doctor_choose_tier_count(spark, data_dir), [])


class TestCallPlan:
    def test_returns_top_ten_doctors_per_tier(self, spark, given, ranked):
        expected = [
            (tier, rank, doctor_id, proba, description)
            for tier, description in TIER_DESCRIPTIONS.items()
            for rank, (_, proba, doctor_id) in enumerate(
                [row for row in ranked if row[0] == tier][:10], 1
            )
        ]
        assert_rows(queries.top_doctors_per_tier(spark, given), expected)

    def test_export_from_raw_files_is_independent_of_row_order(
        self, spark, given, boosted, ranked, tmp_path
    ):
        CSV.write(
            read_table(spark, given, "prescriptions").repartition(3),
            f"{tmp_path}/offers",
        )
        doctor_rows = read_rows(given, "doctors")[::-1]
        for part in range(3):
            write_file(
                tmp_path / "register" / f"{part}.json",
                json.dumps(doctor_rows[part::3], indent=1),
            )
        plan_df = export_call_plan(
            spark, f"{tmp_path}/offers", f"{tmp_path}/register", f"{tmp_path}/out"
        )
        assert_rows(
            plan_df,
            [
                (doctor_id, proba, tier, TIER_DESCRIPTIONS[tier], rank)
                for rank, (tier, proba, doctor_id) in enumerate(ranked, 1)
            ],
        )

        [folder] = published_folders(spark, f"{tmp_path}/out/recommendations")
        exported_rows = [
            row
            for file in sorted(Path(folder).glob("*.csv"))
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        assert [int(row["doctor_id"]) for row in exported_rows] == [
            doctor_id for *_, doctor_id in ranked
        ]

        def read_report(name: str):
            return read_published(spark, f"{tmp_path}/out/{name}")

        prescriptions = read_rows(given, "prescriptions")
        for name, rows in [
            ("prescription_nulls", prescriptions),
            ("register_nulls", doctor_rows),
        ]:
            null_counts = [
                (column, len(rows), sum(row[column] is None for row in rows))
                for column in rows[0]
            ]
            assert_rows(
                read_report(name).select("column_name", "n_rows", "n_null"), null_counts
            )
        assert_rows(
            read_report("class_balance"),
            Counter(row["prescribed"] for row in prescriptions).items(),
        )
        test_pdf = boosted.query("is_test")
        assert_rows(
            read_report("test_metrics"),
            [("boosted", len(test_pdf), *compute_classification_metrics(test_pdf))],
        )
        assert_rows(
            read_report("tier_profiles"),
            queries.doctor_tier_profile(spark, given).collect(),
        )


def test_age_curve_matches_maximum_likelihood_fit(spark, filled_dir):
    rows = [
        row
        for row in read_rows(filled_dir, "prescriptions")
        if row["prescribed"] in ("Yes", "No") and row["age"] is not None
    ]
    ages = np.array([row["age"] for row in rows])
    (intercept, slope), _, _ = slow.fit_logit(
        ages, np.array([float(row["prescribed"] == "Yes") for row in rows])
    )
    grid = np.linspace(ages.min(), ages.max(), 100)
    expected = zip(
        range(100),
        grid.tolist(),
        (1 / (1 + np.exp(-intercept - slope * grid))).tolist(),
    )
    assert_rows(queries.prescription_age_curve(spark, filled_dir), expected)


@pytest.mark.parametrize("ages", [(40, 40), (40, 50)], ids=["one age", "separated"])
def test_age_curve_is_empty_without_unique_finite_fit(spark, tmp_path, ages):
    rows = [
        {"row_id": n, "age": age, "prescribed": label}
        for n, (age, label) in enumerate(zip(ages, ["No", "Yes"]))
    ]
    assert queries.prescription_age_curve(
        spark, write_tables(tmp_path, prescriptions=rows)
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        *MODEL_QUERIES,
        *REGISTER_QUERIES,
        queries.doctor_feature_selection,
        queries.prescription_age_curve,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
