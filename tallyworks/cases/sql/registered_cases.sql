-- The registry after all requests are registered, without case and customer ids.
-- uses: decoded_requests, request_customers
SELECT numero_processo, nome AS nome_cliente, tribunal_alias, NULL::BIGINT AS pedido_id
FROM processos
LEFT JOIN clientes USING (cliente_id)
UNION ALL
SELECT numero_processo, nome, tribunal_alias, pedido_id
FROM request_customers
JOIN decoded_requests USING (pedido_id)
WHERE numero_processo NOT IN (SELECT numero_processo FROM processos)
QUALIFY row_number() OVER (PARTITION BY numero_processo ORDER BY pedido_id) = 1
