WITH s AS (SELECT funcionario_id, count(*) AS n, sum(valor_total) AS v FROM vendas
           WHERE status IS NOT NULL AND status <> 'Cancelada' AND data_venda >= TIMESTAMP '2026-03-01 00:00:00' AND data_venda < TIMESTAMP '2026-04-01 00:00:00' GROUP BY funcionario_id)
SELECT f.id, f.nome, f.cargo, f.foto_url, coalesce(s.n, 0) AS total_vendas, coalesce(s.v, 0) AS valor_total,
       CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(coalesce(s.v, 0) AS DOUBLE) / s.n ELSE 0.0 END AS ticket_medio,
       3 AS mes_atual, 2026 AS ano_atual
FROM funcionarios f LEFT JOIN s ON s.funcionario_id = f.id WHERE f.ativo
