SELECT CAST(month(data_venda) AS INTEGER) AS mes, count(*) AS total_vendas,
       coalesce(sum(valor_total), 0) AS valor_total,
       coalesce(sum(valor_total - desconto), 0) AS valor_liquido
FROM vendas
WHERE status IS NOT NULL AND status <> 'Cancelada' AND data_venda >= TIMESTAMP '2025-01-01' AND data_venda < TIMESTAMP '2026-01-01'
GROUP BY 1
