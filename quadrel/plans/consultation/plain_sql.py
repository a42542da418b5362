"""Independent DuckDB reference SQL that the tests compare the consultation queries against."""

IS_USABLE = "coalesce(len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64, false)"

BEST_CHUNKS = f"""
    SELECT request_id, patient_id, question, chunk_id, chunk_text,
        list_sum(list_transform(
            list_zip(q.embedding, c.embedding), lambda pair: pow(CAST(pair[1] AS DOUBLE) - pair[2], 2)
        )) AS squared_distance
    FROM (SELECT DISTINCT * FROM questions WHERE {IS_USABLE}) q
    JOIN (SELECT * FROM stored_chunks WHERE {IS_USABLE}) c USING (patient_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY squared_distance, chunk_id) = 1"""

CONSULT_NEAREST_CHUNKS = f"SELECT * EXCLUDE (question) FROM ({BEST_CHUNKS})"

CONSULT_BUILD_PROMPTS = rf"""
    SELECT request_id, chunk_id,
        E'\nYou are a professional medical assistant. Based only on the following context, '
        || E'provide a helpful and accurate answer.\n\nContext:\n' || chunk_text
        || E'\n\nUser Query:\n' || question || E'\n\nAnswer:' AS prompt
    FROM ({BEST_CHUNKS})"""

CONSULT_ROUTE_REQUESTS = """
    SELECT DISTINCT request_id, patient_id,
        CASE WHEN patient_id NOT IN (SELECT patient_id FROM recordings) THEN 'missing_audio'
            WHEN patient_id IN (SELECT patient_id FROM transcripts) THEN 'cached' ELSE 'transcribe' END AS route
    FROM questions"""

CONSULT_TRANSCRIBE_MISSING = """
    SELECT patient_id,
        CASE WHEN t.transcript IS NOT NULL THEN 'stored'
            WHEN starts_with(hex(audio), hex('RIFF')) THEN 'transcribed' ELSE 'failed' END AS status,
        CASE status WHEN 'transcribed' THEN upper(sha256(audio)) ELSE t.transcript END AS transcript
    FROM recordings FULL JOIN transcripts t USING (patient_id)"""
