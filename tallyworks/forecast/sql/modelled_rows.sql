-- The rows that the per-series models are scored on, without the learned columns.
-- uses: model_features
SELECT sala_id, medicamento_id, semana_referencia, lote_id, is_holdout, saidas
FROM model_features
QUALIFY count(*) OVER (PARTITION BY sala_id, medicamento_id) >= 10
