"""What the hospital queries return, stated independently in DuckDB SQL. The tests compare the two."""

from quadrel.operators.plain_sql import (
    box_stats_sql,
    column_profile_sql,
    correlations_sql,
    held_out,
    union_all_sql,
    value_counts_sql,
)
from quadrel.plans.readmission.cohort import COHORT_COLUMNS, TRIMMED_COUNTS
from quadrel.plans.readmission.features import CATEGORIES, SCALED_COUNTS
from quadrel.plans.readmission.queries import MAIN_ATTRIBUTES, TALLIED_COLUMNS
from quadrel.plans.readmission.stays import ICD9_CHAPTERS
from quadrel.sources.tables import DIAGNOSIS_COLUMNS, SCHEMAS, ENCOUNTER_COUNT_COLUMNS

_COLUMNS = SCHEMAS["encounters"]
_SPECIAL_CHAR_PATTERN = r"'[^a-zA-Z0-9\t-\r\x85\pZ]'"

STAYS = "SELECT DISTINCT *, CASE WHEN readmitted = 'No' THEN 0 ELSE 1 END AS readmitted_flag FROM encounters"
_DIAGNOSED = f"SELECT * FROM ({STAYS}) WHERE diag_2 IS DISTINCT FROM '?' AND diag_3 IS DISTINCT FROM '?'"


def _category(code: str) -> str:
    number = (
        rf"TRY_CAST(regexp_extract({code}, '\A *([0-9]+(\.[0-9]+)?) *\z', 1) AS DOUBLE)"
    )
    ranges = " ".join(
        f"WHEN {number} BETWEEN {a} AND {b} THEN {no}"
        for no, (a, b) in enumerate(ICD9_CHAPTERS, 1)
    )
    return f"CASE WHEN {code} LIKE 'V%' THEN 18 WHEN {code} LIKE 'E%' THEN 19 {ranges} ELSE 0 END AS {code}_category"


def _upper_fence_sql(column: str) -> str:
    q1, q3 = (f"quantile_cont(CAST({column} AS DOUBLE), {p})" for p in (0.25, 0.75))
    return f"{q3} + 1.5 * ({q3} - {q1})"


CHAPTERS = ", ".join(map(_category, DIAGNOSIS_COLUMNS))

_LIMITS = [
    *(
        (name, f"{_upper_fence_sql(name)} FROM step_{earlier}")
        for earlier, name in enumerate(TRIMMED_COUNTS, 3)
    ),
    ("number_emergency", "2"),
    ("number_outpatient", "4"),
    ("number_inpatient", "4"),
]
_LIMIT_STEPS = ", ".join(
    f"""limit_{step}(upper_limit) AS (SELECT {limit}),
    step_{step} AS MATERIALIZED (SELECT * FROM step_{step - 1} WHERE {name} <= (FROM limit_{step}))"""
    for step, (name, limit) in enumerate(_LIMITS, 4)
)
_CLEANING_STEPS = f"""
    WITH step_0 AS (FROM encounters), step_1 AS ({STAYS}), step_2 AS ({_DIAGNOSED}),
    step_3 AS (SELECT * FROM step_2 WHERE {" AND ".join(f"{name} IS NOT NULL" for name in ENCOUNTER_COUNT_COLUMNS)}),
    {_LIMIT_STEPS}"""
COHORT = f"{_CLEANING_STEPS} SELECT * FROM step_11"

CLEANED_EXPORT = f"SELECT {', '.join(COHORT_COLUMNS)}, readmitted_flag FROM ({COHORT})"

READMISSION_COHORT_FUNNEL = _CLEANING_STEPS + " UNION ALL ".join(f"""
    SELECT {step} AS step_no, CAST({f"(FROM limit_{step})" if step > 3 else "NULL"} AS DOUBLE) AS upper_limit,
        (SELECT count(*) FROM step_{step - 1}) - count(*) AS n_dropped, count(*) AS n_left
    FROM step_{step}""" for step in range(1, 12))

_SCALED = ", ".join(
    f"""coalesce((CAST({name} AS DOUBLE) - min({name}) OVER ())
        / nullif(max(CAST({name} AS DOUBLE)) OVER () - min({name}) OVER (), 0), 0) AS {name}_scaled"""
    for name in SCALED_COUNTS
)
_ACTIVE_DUMMY = "SELECT encounter_id, '{0}_' || {0} AS dummy FROM cohort QUALIFY {0} > min({0}) OVER ()"

READMISSION_FEATURE_TABLE = f"""
    WITH cohort AS MATERIALIZED ({COHORT}),
    dummies AS ({union_all_sql(_ACTIVE_DUMMY, CATEGORIES)}),
    active AS (SELECT encounter_id, string_agg(dummy, '|' ORDER BY dummy) AS listed FROM dummies GROUP BY ALL)
    SELECT encounter_id, readmitted_flag, {CHAPTERS}, {_SCALED}, coalesce(listed, '') AS active_dummies,
        CAST((SELECT count(DISTINCT dummy) + 8 FROM dummies) AS INT) AS n_features
    FROM cohort LEFT JOIN active USING (encounter_id)"""

ENCOUNTER_COLUMN_PROFILE = column_profile_sql("encounters", _COLUMNS)

ENCOUNTER_ROWS_WITH_NULLS = f"""
    SELECT encounter_id, patient_nbr,
        concat_ws(',', {", ".join(f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in _COLUMNS)}) AS null_columns
    FROM encounters
    WHERE null_columns <> ''"""

ENCOUNTER_DUPLICATE_ROWS = f"""
    SELECT encounter_id, patient_nbr, row_number() OVER (PARTITION BY {", ".join(_COLUMNS)}) AS copy_no
    FROM encounters
    QUALIFY copy_no > 1"""

ENCOUNTER_VALUE_COUNTS = value_counts_sql(STAYS, TALLIED_COLUMNS)

ENCOUNTER_SPECIAL_CHAR_COLUMNS = union_all_sql(
    f"""SELECT '{{0}}' AS column_name, count(*) AS n_rows
    FROM encounters WHERE regexp_matches(CAST({{0}} AS VARCHAR), {_SPECIAL_CHAR_PATTERN}) HAVING count(*) > 0""",
    _COLUMNS,
)

DIAGNOSIS_SPECIAL_ROWS = union_all_sql(
    f"""SELECT encounter_id, '{{0}}' AS column_name, {{0}} AS diagnosis, {{0}} = '?' AS is_unknown
    FROM ({STAYS}) WHERE regexp_matches({{0}}, {_SPECIAL_CHAR_PATTERN})""",
    DIAGNOSIS_COLUMNS,
)

ENCOUNTER_CLASS_COUNTS = union_all_sql(
    f"""SELECT '{{0}}' AS column_name, {{0}} AS category, readmitted_flag, count(*) AS n_rows
    FROM ({STAYS}) WHERE {{0}} IS NOT NULL GROUP BY ALL""",
    MAIN_ATTRIBUTES,
)

ENCOUNTER_BOX_STATS = box_stats_sql(
    _DIAGNOSED, ENCOUNTER_COUNT_COLUMNS, "readmitted_flag", "INT"
)

READMISSION_COHORT_BOX_STATS = box_stats_sql(
    COHORT, ENCOUNTER_COUNT_COLUMNS, "readmitted_flag", "INT"
)

ENCOUNTER_OUTLIER_REPORT = f"WITH stays AS ({_DIAGNOSED})" + union_all_sql(
    """
    SELECT '{0}' AS column_name, count(x) AS n_values,
        min(q1 - 1.5 * (q3 - q1)) AS lower_fence, min(q3 + 1.5 * (q3 - q1)) AS upper_fence,
        count(*) FILTER (x > q3 + 1.5 * (q3 - q1)) AS n_above, 100 * n_above / nullif(n_values, 0) AS pct_above
    FROM (
        SELECT CAST({0} AS DOUBLE) AS x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
        FROM stays
    )""",
    ENCOUNTER_COUNT_COLUMNS,
)

ENCOUNTER_CORRELATIONS = correlations_sql(
    _DIAGNOSED, [*ENCOUNTER_COUNT_COLUMNS, "readmitted_flag"]
)

DIAGNOSIS_CATEGORIES = f"SELECT encounter_id, {CHAPTERS} FROM ({STAYS})"

ENCOUNTER_HOLDOUT_SPLIT = (
    f"SELECT encounter_id, {held_out('encounter_id', 0.2)} AS is_test FROM ({STAYS})"
)

HBA1C_READMISSION_RATES = f"""
    SELECT diag_1_category, a1cresult, count(*) AS n_encounters, count(DISTINCT patient_nbr) AS n_patients,
        count(*) FILTER (readmitted_flag = 1) AS n_readmitted, avg(readmitted_flag) AS readmission_rate,
        count(*) / sum(count(*)) OVER (PARTITION BY diag_1_category) AS category_share
    FROM (SELECT *, {_category("diag_1")} FROM ({STAYS}))
    WHERE a1cresult IS NOT NULL
    GROUP BY diag_1_category, a1cresult"""
