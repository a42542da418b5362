"""Build, rank and export a call plan with each doctor's propensity score and marketing tier."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from quadrel.functions.codes import recode_values
from quadrel.operators.evaluation import compare_models
from quadrel.operators.ordering import with_row_number, top_n_per_group
from quadrel.operators.profiling import null_counts
from quadrel.plans.targeting.doctor_features import LABEL, build_doctor_features
from quadrel.plans.targeting.propensity import Propensity
from quadrel.plans.targeting.segments import (
    TIER_DESCRIPTIONS,
    Segmentation,
    tier_profiles,
)
from quadrel.session import run_concurrently
from quadrel.sources.csv_files import scan_csv_with_schema
from quadrel.sources.formats import CSV
from quadrel.sources.json_files import scan_json_inferred
from quadrel.sources.stored import publish, publish_all
from quadrel.sources.tables import SCHEMAS
from quadrel.workspace import materialize_as_parquet


@dataclass(frozen=True)
class CallPlan:
    """Propensity scores and tier assignments, each computed independently from its full input table."""

    scores: DataFrame
    tiered: DataFrame

    def recommendations(self) -> DataFrame:
        """Join scores to tiers, keeping only doctors that have both."""
        scores = self.scores.selectExpr(
            "doctor_id", "probability AS prescription_probability"
        )
        tier_description = recode_values("tier", TIER_DESCRIPTIONS).alias(
            "tier_description"
        )
        return scores.join(
            self.tiered.select("doctor_id", "tier", tier_description), "doctor_id"
        )

    def in_call_order(self) -> DataFrame:
        """Sort and number the recommendations by tier, then prescription probability, both descending."""
        order_by = [desc("tier"), desc("prescription_probability"), "doctor_id"]
        return with_row_number(self.recommendations(), order_by, "call_order")

    def best_per_tier(self, count: int) -> DataFrame:
        """Return the top ``count`` doctors in each tier, ranked by prescription probability."""
        order_by = [desc("prescription_probability"), "doctor_id"]
        top_doctors = top_n_per_group(
            self.recommendations(), ["tier"], order_by, count, "tier_rank"
        )
        return top_doctors.select(
            "tier",
            "tier_rank",
            "doctor_id",
            "prescription_probability",
            "tier_description",
        )

    def test_metrics(self) -> DataFrame:
        """Evaluate the propensity model on the test set."""
        test_scores = self.scores.filter("is_test").withColumn(
            "model_name", lit("boosted")
        )
        return compare_models(test_scores, "model_name", LABEL, "probability").drop(
            "auc_rank"
        )


def fit_call_plan(prescriptions: DataFrame, register: DataFrame) -> CallPlan:
    """Fit the propensity and segmentation models concurrently."""
    fit_tasks = [
        lambda: Propensity(build_doctor_features(prescriptions)).boosted_scores(),
        lambda: Segmentation(register).tiers(),
    ]
    return CallPlan(*run_concurrently(prescriptions.sparkSession, fit_tasks))


def read_register(spark: SparkSession, json_dir: str) -> DataFrame:
    """Read the doctor register from JSON array or JSON Lines files. The schema is inferred, so integers are bigint."""
    expected_schema = {
        name: "bigint" if data_type == "int" else data_type
        for name, data_type in SCHEMAS["doctors"].items()
    }
    return scan_json_inferred(spark, json_dir, expected_schema).selectExpr(
        *expected_schema
    )


def export_call_plan(
    spark: SparkSession,
    prescriptions_csv: str,
    register_json: str,
    output_root: str,
    multi_line: bool = True,
) -> DataFrame:
    """Build the call plan from raw files, publish it and return it.

    The plan is written to ``recommendations`` under ``output_root`` as CSV files in call order, alongside
    reports on the inputs, the propensity model and the tiers. Disable ``multi_line`` if no CSV field contains
    a line break, so that large files can be split across tasks.
    """
    raw_prescriptions = scan_csv_with_schema(
        spark, prescriptions_csv, SCHEMAS["prescriptions"], multiLine=multi_line
    )
    prescriptions, register = run_concurrently(
        spark,
        [
            lambda: materialize_as_parquet(raw_prescriptions),
            lambda: materialize_as_parquet(read_register(spark, register_json)),
        ],
    )
    input_reports = {
        "prescription_nulls": null_counts(prescriptions),
        "register_nulls": null_counts(register),
        "class_balance": prescriptions.groupBy("prescribed").agg(
            expr("count(*) AS n_rows")
        ),
    }
    plan, _ = run_concurrently(
        spark,
        [
            lambda: fit_call_plan(prescriptions, register),
            lambda: publish_all(input_reports, output_root),
        ],
    )

    def publish_recommendations() -> DataFrame:
        ranked_df = plan.in_call_order()
        publish(ranked_df, f"{output_root}/recommendations", CSV)
        return ranked_df

    def publish_reports() -> None:
        publish_all(
            {
                "test_metrics": plan.test_metrics(),
                "tier_profiles": tier_profiles(plan.tiered),
            },
            output_root,
        )

    return run_concurrently(spark, [publish_recommendations, publish_reports])[0]
