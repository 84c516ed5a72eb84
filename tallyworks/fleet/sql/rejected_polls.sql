-- The polls that must not reach bronze.
-- uses: judged_polls
SELECT coleta_id, fonte, ingest_date, reason, length(corpo)::INTEGER AS body_length
FROM judged_polls
WHERE reason IS NOT NULL
