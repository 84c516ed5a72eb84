-- Changes of instance, class, judging body or secrecy level from one readable fetch to the next.
-- uses: parsed_statuses
WITH fetches AS (
    SELECT *
    FROM parsed_statuses
    WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY processo_id, data_consulta ORDER BY payload_bruto DESC) = 1
), readings AS (
    SELECT processo_id, data_consulta,
           unnest(['grau', 'classe_codigo', 'orgao_julgador_codigo', 'nivel_sigilo']) AS field_name,
           unnest([grau, classe_codigo::VARCHAR, orgao_julgador_codigo::VARCHAR, nivel_sigilo::VARCHAR]) AS new_value
    FROM fetches
)
SELECT processo_id, data_consulta, field_name, lag(data_consulta) OVER in_time AS previous_fetch,
       lag(new_value) OVER in_time AS old_value, new_value
FROM readings
WINDOW in_time AS (PARTITION BY processo_id, field_name ORDER BY data_consulta)
QUALIFY previous_fetch IS NOT NULL AND old_value IS DISTINCT FROM new_value
