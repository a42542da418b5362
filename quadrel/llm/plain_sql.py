"""The corpus queries that DuckDB can state directly, without regard to cost. The tests compare the two."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, NULL AS item, false AS is_item, text FROM documents
    UNION ALL SELECT NULL, NULL, item_id::VARCHAR, true, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row, doc_id, item, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS MATERIALIZED (
    SELECT row, item, is_item, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS run
    FROM worded, widths WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.row, b.item, unnest(range(d.place, d.place + d.width)) AS word
    FROM runs d JOIN runs b ON d.run = b.run WHERE b.is_item AND NOT d.is_item
), found AS (
    SELECT row, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items FROM hits GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (row) WHERE NOT is_item
"""

REPEATED_LINES = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, coalesce(doc_id, 9223372036854775807) AS doc, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc > min(doc) OVER (PARTITION BY line_key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id
"""
