-- Each case's newest payload, readable or not.
-- uses: parsed_statuses
SELECT *
FROM parsed_statuses
QUALIFY row_number() OVER (PARTITION BY processo_id ORDER BY data_consulta DESC, payload_bruto DESC) = 1
