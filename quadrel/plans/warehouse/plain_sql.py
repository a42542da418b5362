"""What the warehouse queries return, stated independently in DuckDB SQL. The tests compare the two."""

from quadrel.sources.tables import FACT_ATTRIBUTES, TITLE_ATTRIBUTES

OPEN_END = "TIMESTAMP '9999-12-31 00:00:00'"
ATTRIBUTES = ", ".join(FACT_ATTRIBUTES)

DELIVERED = f"""
    SELECT platform, delivered_at,
        {", ".join(f"nullif({name}, '') AS {name}" for name in ["show_id", *TITLE_ATTRIBUTES])}
    FROM catalog_rows"""
ISO_DATE = """CASE WHEN regexp_full_match(date_added, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_added >= '0001'
    THEN try_strptime(date_added, '%Y-%m-%d') END"""
HAS_BAD_INTEGER = " OR ".join(
    f"coalesce(NOT regexp_full_match({name}, '-?[0-9]{{1,9}}'), false)"
    for name in ("release_year", "duration_min", "duration_season")
)
STAGED = "SELECT * RENAME (duration_season AS num_seasons) FROM stage_titles"
MONTH_ADDED = "CAST(date_trunc('month', date_added) AS DATE)"
MEASURES = """
    count(*) AS total_titles,
    count(*) FILTER (show_type = 'Movie') AS total_movies,
    count(*) FILTER (show_type = 'TV Show') AS total_tv_shows,
    avg(duration_min) FILTER (show_type = 'Movie') AS avg_movie_duration_min,
    avg(num_seasons) FILTER (show_type = 'TV Show') AS avg_tvshow_seasons,
    count(DISTINCT director) AS unique_directors,
    count(DISTINCT country) AS unique_countries"""


def _initial_versions_sql(at: str) -> str:
    return f"""
    SELECT CAST(CAST(md5(stage_sk || '_' || platform) AS UUID) AS VARCHAR) AS fact_sk, stage_sk, platform, {ATTRIBUTES},
        TIMESTAMP '{at}' AS update_timestamp, TIMESTAMP '{at}' AS effective_from, {OPEN_END} AS effective_to
    FROM ({STAGED})"""


FACT_SCD1_LOAD = _initial_versions_sql("2025-01-07 00:00:00")

FACT_SCD2_INITIAL_LOAD = _initial_versions_sql("2025-01-06 03:00:00")

STAGE_REJECTS_EXPORT = (
    f"SELECT DISTINCT * EXCLUDE (show_id) FROM ({DELIVERED}) WHERE show_id IS NULL"
)

STAGE_KEY_VIOLATIONS = f"""
    SELECT platform, delivered_at, show_id,
        CASE WHEN show_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS violation,
        CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_variants
    FROM (SELECT *, count(*) AS copies FROM ({DELIVERED}) GROUP BY ALL)
    GROUP BY platform, delivered_at, show_id
    HAVING show_id IS NULL OR count(*) > 1"""

DELIVERY_QUALITY_REPORT = f"""
    SELECT platform, delivered_at,
        CAST(sum(copies) AS BIGINT) AS n_rows,
        CAST(sum(copies - 1) AS BIGINT) AS n_repeats,
        count(*) FILTER (show_id IS NULL) AS n_null_keys,
        count(DISTINCT show_id) AS n_keys,
        count(*) FILTER (date_added IS NOT NULL AND {ISO_DATE} IS NULL) AS n_bad_dates,
        count(*) FILTER ({HAS_BAD_INTEGER}) AS n_bad_integers
    FROM (SELECT *, count(*) AS copies FROM ({DELIVERED}) GROUP BY ALL)
    GROUP BY platform, delivered_at"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM h.{name} THEN '{name}' END"
    for name in FACT_ATTRIBUTES
)

FACT_CHANGE_DETECTION = f"""
    WITH pairs AS (
        SELECT platform, stage_sk, s.load_timestamp, h.effective_from, concat_ws(',', {_DIFFERENCES}) AS differences
        FROM ({STAGED}) s
        FULL JOIN (SELECT * FROM title_history WHERE effective_to = {OPEN_END}) h USING (platform, stage_sk)
    )
    SELECT platform, stage_sk,
        CASE WHEN count(effective_from) = 0 THEN 'new' WHEN count(load_timestamp) = 0 THEN 'absent'
            WHEN bool_or(differences = '') THEN 'unchanged' ELSE 'changed' END AS status,
        CASE WHEN status = 'changed' THEN arg_max(differences, effective_from) END AS changed_columns
    FROM pairs
    GROUP BY platform, stage_sk"""

FACT_HISTORY_AUDIT = f"""
    SELECT platform, stage_sk, count(*) AS n_versions,
        count(*) FILTER (effective_to = {OPEN_END}) AS n_open,
        count(*) FILTER (effective_to < next_from) AS n_gaps,
        count(*) FILTER (effective_to > next_from) AS n_overlaps,
        count(*) FILTER (effective_to <= effective_from) AS n_empty
    FROM (
        SELECT *, lead(effective_from) OVER (PARTITION BY platform, stage_sk ORDER BY effective_from) AS next_from
        FROM title_history
    )
    GROUP BY platform, stage_sk
    HAVING n_open <> 1 OR n_gaps > 0 OR n_overlaps > 0 OR n_empty > 0"""

FACT_ATTRIBUTE_CHANGES = " UNION ALL ".join(f"""
    SELECT platform, effective_from, '{name}' AS column_name, count(*) AS n_changed,
        count(*) FILTER (earlier IS NULL) AS n_filled, count(*) FILTER ({name} IS NULL) AS n_cleared
    FROM (
        SELECT *, lag({name}) OVER versions AS earlier, row_number() OVER versions AS version_no
        FROM title_history
        WINDOW versions AS (PARTITION BY platform, stage_sk ORDER BY effective_from)
    )
    WHERE version_no > 1 AND earlier IS DISTINCT FROM {name}
    GROUP BY platform, effective_from""" for name in FACT_ATTRIBUTES)

CATALOG_AS_OF = f"""
    SELECT platform, stage_sk, fact_sk, {ATTRIBUTES}, effective_from
    FROM title_history
    WHERE effective_from <= TIMESTAMP '2024-10-01 02:30:00' AND effective_to > TIMESTAMP '2024-10-01 02:30:00'
    QUALIFY row_number() OVER (PARTITION BY platform, stage_sk ORDER BY effective_from DESC) = 1"""

KPI_SUMMARY_REFRESH = f"""
    SELECT platform, {MONTH_ADDED} AS content_added_month, release_year, {MEASURES}
    FROM title_history
    GROUP BY ALL"""

KPI_CURRENT_CATALOG = f"""
    WITH titles AS (SELECT *, {MONTH_ADDED} AS month_added FROM title_history WHERE effective_to = {OPEN_END})
    SELECT 'month' AS grain, platform, month_added AS content_added_month, {MEASURES}
    FROM titles GROUP BY platform, month_added
    UNION ALL SELECT 'platform', platform, NULL, {MEASURES} FROM titles GROUP BY platform
    UNION ALL SELECT 'all', NULL, NULL, {MEASURES} FROM titles HAVING count(*) > 0"""

DASHBOARD_REFRESH = f"""
    WITH cells AS (SELECT * FROM ({KPI_SUMMARY_REFRESH}) WHERE release_year IS NOT NULL),
    overall AS (
        SELECT CAST(coalesce(sum(COLUMNS('total_.*|unique_countries')), 0) AS DOUBLE) AS "\\0" FROM cells
    ),
    platforms AS (
        SELECT platform, CAST(sum(COLUMNS('total_.*|unique_directors')) AS DOUBLE) AS "\\0", avg(COLUMNS('avg_.*'))
        FROM cells GROUP BY platform
    )
    SELECT 'overall' AS panel, 'all' AS item, metric, amount FROM overall UNPIVOT (amount FOR metric IN (COLUMNS(*)))
    UNION ALL
    SELECT 'platform', platform, metric, amount
    FROM platforms UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(* EXCLUDE (platform))))
    UNION ALL
    SELECT 'month', strftime(content_added_month, '%Y-%m'), 'total_titles', CAST(sum(total_titles) AS DOUBLE)
    FROM cells WHERE content_added_month IS NOT NULL GROUP BY content_added_month"""

DASHBOARD_FILTER_DOMAINS = """
    SELECT DISTINCT platform, min(release_year) OVER () AS first_year, max(release_year) OVER () AS last_year
    FROM title_history"""

DASHBOARD_FILTERED_VIEW = f"""
    SELECT platform,
        CAST(sum(total_titles) AS BIGINT) AS total_titles,
        CAST(sum(total_movies) AS BIGINT) AS total_movies,
        CAST(sum(total_tv_shows) AS BIGINT) AS total_tv_shows,
        avg(avg_movie_duration_min) AS avg_movie_duration_min,
        avg(avg_tvshow_seasons) AS avg_tvshow_seasons,
        CAST(sum(unique_directors) AS BIGINT) AS unique_directors,
        CAST(sum(unique_countries) AS BIGINT) AS unique_countries
    FROM ({KPI_SUMMARY_REFRESH})
    WHERE platform IN ('amberfen', 'corvane', 'dapplo') AND release_year BETWEEN 2000 AND 2022
    GROUP BY platform"""
