-- The typed case details in every readable log row.
-- uses: parsed_statuses
SELECT * EXCLUDE (payload_bruto, document) FROM parsed_statuses WHERE document IS NOT NULL
