SELECT strftime(data_venda, '%Y-%m') AS mes, count(*) AS total, coalesce(sum(valor_total), 0) AS receita
FROM vendas WHERE status IS NOT NULL AND status <> 'Cancelada' AND data_venda >= TIMESTAMP '2025-03-15 00:00:00'
GROUP BY 1
