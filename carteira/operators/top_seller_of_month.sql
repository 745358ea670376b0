WITH s AS (SELECT funcionario_id, sum(valor_total) AS v FROM vendas
           WHERE status IS NOT NULL AND status <> 'Cancelada' AND data_venda >= TIMESTAMP '2026-03-01 00:00:00' AND data_venda < TIMESTAMP '2026-04-01 00:00:00' GROUP BY funcionario_id)
SELECT f.id, f.nome, coalesce(s.v, 0) AS valor_total
FROM funcionarios f LEFT JOIN s ON s.funcionario_id = f.id WHERE f.ativo
ORDER BY valor_total DESC, f.id LIMIT 1
