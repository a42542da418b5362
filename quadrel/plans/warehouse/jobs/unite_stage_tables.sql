-- The fact table's input. The stage tables of all platforms are read as one dataset, in which each row
-- is tagged with its platform. So no two tables share a row, and the union needs no DISTINCT.
SELECT
    stage_sk,
    platform,
    show_type,
    title,
    director,
    cast_members,
    country,
    date_added,
    release_year,
    duration_min,
    duration_season AS num_seasons,
    rating,
    categories,
    description,
    load_timestamp
FROM {stage}
