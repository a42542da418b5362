"""Join prescriptions to the doctor register for reconciliation and ranking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from quadrel.functions.sql_text import format_per_column, struct_sql
from quadrel.operators.ordering import top_n_per_group
from quadrel.operators.skew import find_skewed_keys, salted_left_join
from quadrel.sources.tables import DOCTOR_PROFILE


def reconcile_profiles(prescriptions: DataFrame, register: DataFrame) -> DataFrame:
    """For each doctor in either table, check the denormalised profiles in the prescriptions against the register.

    A shared account or a null ``doctor_id`` can heavily skew the join key, so the join is salted.
    """
    join_keys = ["doctor_id"]
    profiles = register.selectExpr(
        "doctor_id", f"{struct_sql(DOCTOR_PROFILE)} AS registered"
    )
    joined_df = salted_left_join(
        prescriptions,
        profiles,
        join_keys,
        "row_id",
        find_skewed_keys(prescriptions, join_keys),
    )
    mismatch_expr = format_per_column(
        "{column} != registered.{column}", DOCTOR_PROFILE, " OR "
    )
    flags_df = joined_df.selectExpr(
        "doctor_id", "false AS is_entry", f"{mismatch_expr} AS differs"
    ).union(register.selectExpr("doctor_id", "true", "false"))
    counts = flags_df.groupBy("doctor_id").agg(
        expr("bool_or(is_entry) AS is_registered"),
        expr("count_if(NOT is_entry) AS n_rows"),
        expr("count_if(differs) AS n_differing"),
    )
    status_expr = """CASE WHEN NOT is_registered THEN 'unregistered' WHEN n_rows = 0 THEN 'no_prescriptions'
        WHEN n_differing > 0 THEN 'differs' ELSE 'matches' END AS status"""
    return counts.selectExpr("doctor_id", status_expr, "n_rows", "n_differing")


def get_top_prescribers(
    prescriptions: DataFrame, register: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` most frequent prescribers per registered specialty. Rows are aggregated before the join."""
    totals = prescriptions.groupBy("doctor_id").agg(
        expr("count_if(prescribed = 'Yes') AS n_prescribed"), expr("count(*) AS n_rows")
    )
    joined_df = totals.join(
        register.select("doctor_id", "specialty").dropna(), "doctor_id"
    )
    top_doctors = top_n_per_group(
        joined_df,
        ["specialty"],
        [desc("n_prescribed"), "doctor_id"],
        count,
        "specialty_rank",
    )
    return top_doctors.select(
        "specialty", "specialty_rank", "doctor_id", "n_prescribed", "n_rows"
    )
