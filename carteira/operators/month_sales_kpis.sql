SELECT count(*) AS total_vendas_mes, coalesce(sum(valor_total), 0) AS receita_mes,
       CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(valor_total), 0) AS DOUBLE) / count(*) ELSE 0.0 END AS ticket_medio
FROM vendas WHERE status IS NOT NULL AND status <> 'Cancelada' AND data_venda >= TIMESTAMP '2026-03-01 00:00:00' AND data_venda < TIMESTAMP '2026-04-01 00:00:00'
