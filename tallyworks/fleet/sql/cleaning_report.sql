-- Per ingestion day, the listed vehicles that were incomplete, duplicates or kept.
-- uses: judged_polls, flat_positions, silver
WITH asked AS (
    SELECT ingest_date, count(*) AS polls, count(*) - count(body) AS unreadable_polls FROM judged_polls GROUP BY 1
), listed AS (
    SELECT timezone('UTC', ingestion_timestamp_utc)::DATE AS ingest_date, count(*) AS n_raw,
           count(*) FILTER (timestamp_captura IS NULL OR latitude IS NULL OR longitude IS NULL) AS n_invalid
    FROM flat_positions
    GROUP BY 1
), kept AS (
    SELECT timezone('UTC', ingestion_timestamp_utc)::DATE AS ingest_date, count(*) AS n_final FROM silver GROUP BY 1
)
SELECT ingest_date, polls, unreadable_polls, coalesce(n_raw, 0) AS raw_rows, coalesce(n_invalid, 0) AS invalid_rows,
       raw_rows - invalid_rows - coalesce(n_final, 0) AS duplicate_rows, coalesce(n_final, 0) AS final_rows
FROM asked
LEFT JOIN listed USING (ingest_date)
LEFT JOIN kept USING (ingest_date)
