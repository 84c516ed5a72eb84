-- Every log row that has a payload, with its document and typed details if it is a JSON object.
WITH documents AS (
    SELECT *, CASE WHEN json_type(CASE WHEN json_valid(payload_bruto) THEN payload_bruto END) = 'OBJECT'
                   THEN payload_bruto END AS document
    FROM status_processos
    WHERE payload_bruto IS NOT NULL
), coded AS (
    SELECT *, list_transform(
        json_extract_string(document, [
            '$.nivelSigilo', '$.classe.codigo', '$.formato.codigo', '$.sistema.codigo', '$.orgaoJulgador.codigo',
            '$.orgaoJulgador.codigoMunicipioIBGE', '$.assuntos[0].codigo'
        ]),
        lambda code: TRY_CAST(regexp_extract(code, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT)
    ) AS codes
    FROM documents
)
SELECT processo_id, data_consulta, payload_bruto, document,
       try_strptime(regexp_extract(document ->> 'dataAjuizamento', '^\d{8}'), '%Y%m%d')::DATE AS data_ajuizamento,
       document ->> 'grau' AS grau,
       TRY_CAST(codes[1] AS INTEGER) AS nivel_sigilo,
       document ->> '$.classe.nome' AS classe_nome, codes[2] AS classe_codigo,
       document ->> '$.formato.nome' AS formato_nome, codes[3] AS formato_codigo,
       document ->> '$.sistema.nome' AS sistema_nome, codes[4] AS sistema_codigo,
       document ->> 'tribunal' AS tribunal,
       document ->> '$.orgaoJulgador.nome' AS orgao_julgador_nome, codes[5] AS orgao_julgador_codigo,
       codes[6] AS orgao_julgador_municipio_ibge,
       document ->> '$.assuntos[0].nome' AS assunto_1_nome, codes[7] AS assunto_1_codigo
FROM coded
