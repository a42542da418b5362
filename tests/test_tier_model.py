"""Tests that a saved tier model matches NumPy on new doctors and preserves the training set's tier assignments."""

import json

import numpy as np
import pandas as pd

from quadrel.cli import main
from quadrel.operators.encoding import indicator_feature, scaled_feature
from quadrel.plans.targeting import queries
from quadrel.plans.targeting.tier_model import TierModel
from quadrel.sources.stored import read_published
from quadrel.sources.tables import DOCTOR_PROFILE, read_table
from tests.support import slow
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.data import read_rows, write_file, write_tables


def make_doctor(doctor_id: int, **overrides) -> dict:
    defaults = {
        name: 1 if data_type == "int" else "usual"
        for name, data_type in DOCTOR_PROFILE.items()
    }
    return {"doctor_id": doctor_id, **defaults, **overrides}


def test_assigns_new_doctors_to_nearest_centroid(spark, filled_dir):
    assignments = queries.doctor_tier_assignment(spark, filled_dir).collect()
    train_assignments = sorted(
        (row.doctor_id, row.tier, row.centre_distance)
        for row in assignments
        if not row.is_new
    )
    assert_rows(queries.doctor_segmentation(spark, filled_dir), train_assignments)

    doctors = read_rows(filled_dir, "doctors")
    train_pdf, points = slow.encode_doctor_features(doctors)
    centroids = (
        pd.DataFrame(points)
        .groupby(np.array([tier for _, tier, _ in train_assignments]))
        .mean()
        .to_numpy()
    )
    prescriptions_pdf = pd.DataFrame(
        read_rows(filled_dir, "prescriptions")
    ).sort_values("row_id")
    profiles_pdf = (
        prescriptions_pdf.groupby("doctor_id")[list(DOCTOR_PROFILE)].first().dropna()
    )
    new_pdf = profiles_pdf.drop([row["doctor_id"] for row in doctors], errors="ignore")
    numeric = train_pdf.select_dtypes("number")
    categorical = train_pdf.select_dtypes(exclude="number")
    scaled = (new_pdf[numeric.columns] - numeric.mean()) / numeric.std(ddof=0)
    one_hot = pd.get_dummies(new_pdf[categorical.columns], dtype=float).reindex(
        columns=pd.get_dummies(categorical).columns
    )
    distances = np.linalg.norm(
        np.column_stack([scaled, one_hot.fillna(0)])[:, None] - centroids, axis=2
    )
    expected = [
        (int(key), True, int(row.argmin()), float(row.min()))
        for key, row in zip(new_pdf.index, distances)
    ]
    assert expected
    assert_rows([row for row in assignments if row.is_new], expected)


def test_breaks_ties_by_lowest_tier_and_ignores_unseen_categories_and_constant_features(
    spark, tmp_path
):
    features = [
        scaled_feature("age", 0.0, 0.0),
        *(indicator_feature("specialty", level) for level in ("", "b")),
    ]
    TierModel(features, np.array([[0.0, 1, 0], [0, 0, 1]])).save(
        spark, f"{tmp_path}/model"
    )
    doctors = [
        make_doctor(1, specialty="B"),
        make_doctor(2, specialty="b", age=99),
        make_doctor(3, specialty=""),
        make_doctor(4, age=None),
    ]
    new_doctors_df = read_table(
        spark, write_tables(tmp_path, doctors=doctors), "doctors"
    )
    assignments_df = TierModel.load(spark, f"{tmp_path}/model").assign(new_doctors_df)
    assert_rows(
        assignments_df.select("doctor_id", "tier", "centre_distance"),
        [(1, 0, 1.0), (2, 1, 0.0), (3, 0, 0.0)],
    )
    assert "Exchange" not in get_physical_plan(assignments_df)


def test_returns_no_assignments_without_valid_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        doctors=[make_doctor(1, age=None)],
        prescriptions=[{"row_id": 1, **make_doctor(2)}],
    )
    assert_rows(queries.doctor_tier_assignment(spark, data_dir), [])


def test_cli_assign_tiers_uses_model_saved_by_fit_tiers(spark, tmp_path):
    doctors = [make_doctor(i, prescription_volume=100 * i) for i in range(4)]
    write_file(tmp_path / "register/doctors.json", json.dumps(doctors))
    write_file(
        tmp_path / "new/doctors.json",
        json.dumps([make_doctor(9, prescription_volume=210)]),
    )
    main(
        ["fit-tiers", f"{tmp_path}/register", f"{tmp_path}/model", f"{tmp_path}/fitted"]
    )
    main(["assign-tiers", f"{tmp_path}/new", f"{tmp_path}/model", f"{tmp_path}/placed"])
    assert_rows(
        read_published(spark, f"{tmp_path}/placed").select("doctor_id", "tier"),
        [(9, 2)],
    )
