-- Every lot, flagged by its days left on 2026-07-06.
-- uses: lot_dimension
SELECT lote_id, data_validade, quantidade_inicial,
       (data_validade - DATE '2026-07-06')::INTEGER AS dias_para_vencer,
       CASE WHEN dias_para_vencer <= 0 THEN 'expired'
            WHEN dias_para_vencer <= 30 THEN 'within_30'
            WHEN dias_para_vencer <= 90 THEN 'within_90'
            WHEN dias_para_vencer > 90 THEN 'later'
            ELSE 'unknown' END AS expiry_flag
FROM lot_dimension
