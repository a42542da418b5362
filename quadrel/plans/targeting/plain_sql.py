"""What the targeting queries return, stated independently in DuckDB SQL. The tests compare the two."""

from quadrel.operators import plain_sql
from quadrel.operators.plain_sql import union_all_sql
from quadrel.plans.targeting.doctor_features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PROFILE_NUMERIC_COLUMNS,
)
from quadrel.sources.tables import DOCTOR_PROFILE, DRUG_MEASURES, SCHEMAS

_OUTCOME = "CASE prescribed WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"
_OFFERS = f"SELECT *, {_OUTCOME} AS outcome FROM prescriptions WHERE prescribed IN ('Yes', 'No')"

PRESCRIPTION_COLUMN_PROFILE = plain_sql.column_profile_sql(
    "prescriptions", SCHEMAS["prescriptions"]
)

DOCTOR_COLUMN_PROFILE = plain_sql.column_profile_sql("doctors", SCHEMAS["doctors"])

PRESCRIPTION_CLASS_COUNTS = f"""
    SELECT 'marketing_push' AS column_name, marketing_push AS category, prescribed, count(*) AS n_rows
    FROM ({_OFFERS}) WHERE marketing_push IS NOT NULL GROUP BY ALL"""

PRESCRIPTION_CLASS_BALANCE = f"""
    SELECT * EXCLUDE (column_name) FROM ({plain_sql.value_counts_sql("FROM prescriptions", ["prescribed"])})"""

PRESCRIPTION_NUMERIC_SUMMARY = plain_sql.numeric_summary_sql(
    "prescriptions", [*DRUG_MEASURES, *PROFILE_NUMERIC_COLUMNS]
)

DOCTOR_NUMERIC_SUMMARY = plain_sql.numeric_summary_sql(
    "doctors", PROFILE_NUMERIC_COLUMNS
)

PRESCRIPTION_CORRELATIONS = plain_sql.correlations_sql(
    f"SELECT * REPLACE ({_OUTCOME} AS prescribed) FROM prescriptions",
    [*PROFILE_NUMERIC_COLUMNS, "prescribed"],
)

PRESCRIPTION_PRICE_SENSITIVITY_BOXES = plain_sql.box_stats_sql(
    _OFFERS, ["drug_price_sensitivity"], "prescribed", "DOUBLE"
)

PRESCRIPTION_RATE_BY_GROUP = union_all_sql(
    f"""SELECT '{{0}}' AS column_name, {{0}} AS category, count(*) AS n_rows,
        count(*) FILTER (outcome = 1) AS n_prescribed, avg(outcome) AS prescription_rate,
        avg(outcome) - 1.96 * stddev_samp(outcome) / sqrt(count(*)) AS rate_low,
        avg(outcome) + 1.96 * stddev_samp(outcome) / sqrt(count(*)) AS rate_high
    FROM ({_OFFERS}) WHERE {{0}} IS NOT NULL GROUP BY {{0}}""",
    ["specialty", "received_sample", "marketing_push"],
)

PRESCRIPTION_TRUST_DENSITY = f"""
    WITH offers AS (
        SELECT prescribed, trust_in_pharma AS x, stddev_samp(x) OVER class * pow(count(*) OVER class, -0.2) AS h
        FROM ({_OFFERS}) WHERE trust_in_pharma IS NOT NULL
        WINDOW class AS (PARTITION BY prescribed)
    ),
    estimates AS (
        SELECT prescribed, CAST(step AS INT) AS grid_no, step / 10 AS grid_value,
            avg(exp(-pow((step / 10 - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
        FROM (SELECT *, unnest(range(61)) AS step FROM offers WHERE h > 0)
        GROUP BY prescribed, step
    )
    SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM estimates"""

_EARLIEST_PROFILE = ", ".join(
    f"first({name} ORDER BY row_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in DOCTOR_PROFILE
)

DOCTOR_FEATURE_TABLE = f"""
    SELECT *, CAST(prescription_rate > quantile_cont(prescription_rate, 0.5) OVER () AS INT) AS high_prescriber
    FROM (
        SELECT doctor_id, count(*) FILTER (prescribed = 'Yes') / nullif(count({_OUTCOME}), 0) AS prescription_rate,
            {_EARLIEST_PROFILE},
            {", ".join(f"avg({name}) FILTER (isfinite({name})) AS {name}" for name in DRUG_MEASURES)},
            first(marketing_push ORDER BY n_alike DESC, marketing_push) AS marketing_push,
            count(*) FILTER (received_sample = 'Yes') / count(*) AS sample_received_ratio,
            count(*) FILTER (attended_drug_seminar = 'Yes') / count(*) AS seminar_attended_ratio
        FROM (
            SELECT *, count(marketing_push) OVER (PARTITION BY doctor_id, marketing_push) AS n_alike FROM prescriptions
        )
        WHERE doctor_id IS NOT NULL
        GROUP BY doctor_id
    )"""

_STANDARDISED = """
    SELECT doctor_id, is_test, high_prescriber, '{0}' AS feature,
        CASE WHEN (SELECT min({0}) < max({0}) FROM train)
            THEN ({0} - (SELECT avg({0}) FROM train)) / (SELECT stddev_pop({0}) FROM train) ELSE 0 END AS amount
    FROM complete WHERE EXISTS (FROM train)"""
_INDICATOR = """
    SELECT doctor_id, is_test, high_prescriber, '{0}_' || {0}, 1 FROM complete WHERE {0} IN (SELECT {0} FROM train)"""

DOCTOR_FEATURE_ENCODING = f"""
    WITH complete AS MATERIALIZED (
        SELECT *, {plain_sql.held_out("doctor_id", 0.3)} AS is_test
        FROM ({DOCTOR_FEATURE_TABLE}) WHERE COLUMNS(*) IS NOT NULL
    ),
    train AS (SELECT * FROM complete WHERE NOT is_test)
    {union_all_sql(_STANDARDISED, NUMERIC_FEATURES)} UNION ALL {union_all_sql(_INDICATOR, CATEGORICAL_FEATURES)}"""

TOP_PRESCRIBERS_BY_SPECIALTY = """
    SELECT specialty,
        CAST(row_number() OVER (PARTITION BY specialty ORDER BY n_prescribed DESC, doctor_id) AS INT) AS specialty_rank,
        doctor_id, n_prescribed, n_rows
    FROM (
        SELECT d.specialty, doctor_id, count(*) FILTER (prescribed = 'Yes') AS n_prescribed, count(*) AS n_rows
        FROM prescriptions JOIN doctors d USING (doctor_id)
        WHERE d.specialty IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY specialty_rank <= 10"""

DOCTOR_REGISTER_RECONCILIATION = f"""
    SELECT doctor_id,
        CASE WHEN NOT is_registered THEN 'unregistered' WHEN n_rows = 0 THEN 'no_prescriptions'
            WHEN n_differing > 0 THEN 'differs' ELSE 'matches' END AS status,
        n_rows, n_differing
    FROM (
        SELECT coalesce(p.doctor_id, d.doctor_id) AS doctor_id, count(d.doctor_id) > 0 AS is_registered,
            count(row_id) AS n_rows,
            count(*) FILTER ({" OR ".join(f"p.{name} <> d.{name}" for name in DOCTOR_PROFILE)}) AS n_differing
        FROM prescriptions p FULL JOIN doctors d ON p.doctor_id = d.doctor_id
        GROUP BY 1
    )"""
