-- Every case after the daily job of 2026-07-06, provided that the whole log is older than that run.
-- uses: registered_cases, search_outcomes, refreshed_registry
SELECT numero_processo, c.tribunal_alias, id IS NULL AS is_new, coalesce(answer, 'error') AS outcome,
       (SELECT count(*) FROM status_processos WHERE processo_id = id) + (found IS NOT NULL)::BIGINT AS log_rows,
       if(found IS NULL, data_ajuizamento,
          try_strptime(regexp_extract(found ->> 'dataAjuizamento', '^\d{8}'), '%Y%m%d')::DATE)
           AS data_ajuizamento,
       if(found IS NULL, grau, found ->> 'grau') AS grau,
       if(found IS NULL, classe_nome, found ->> '$.classe.nome') AS classe_nome,
       if(found IS NULL, orgao_julgador_codigo, (found ->> '$.orgaoJulgador.codigo')::BIGINT) AS orgao_julgador_codigo,
       if(found IS NULL, assunto_1_nome, found ->> '$.assuntos[0].nome') AS assunto_1_nome,
       if(found IS NULL, ultima_atualizacao, TIMESTAMP '2026-07-06 07:00:00') AS ultima_atualizacao
FROM registered_cases c
LEFT JOIN search_outcomes USING (tribunal_alias, numero_processo)
LEFT JOIN refreshed_registry USING (numero_processo)
