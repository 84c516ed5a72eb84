-- Every poll with its parsed body, if that is an object, and the reason for which it is rejected, if any.
SELECT coleta_id, ingestion_timestamp_utc, fonte, corpo,
       timezone('UTC', ingestion_timestamp_utc)::DATE AS ingest_date,
       CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body,
       CASE WHEN corpo IS NULL OR regexp_full_match(corpo, '[ \t\r\n]*') THEN 'empty'
            WHEN parsed IS NULL THEN 'malformed'
            WHEN json_type(parsed) <> 'OBJECT' THEN 'not_object'
            WHEN NOT list_contains(json_keys(parsed), 'l') THEN 'no_lines' END AS reason
FROM (SELECT *, CASE WHEN json_valid(corpo) THEN corpo END AS parsed FROM coletas_posicao)
