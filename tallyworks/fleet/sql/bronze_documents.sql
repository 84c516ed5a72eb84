-- The accepted polls, as bronze describes them.
-- uses: judged_polls
SELECT coleta_id, ingest_date, ingestion_timestamp_utc, fonte AS source, body ->> 'hr' AS hora_referencia_api,
       coalesce(json_array_length(body, '$.l'), 0)::INTEGER AS line_count
FROM judged_polls
WHERE reason IS NULL
