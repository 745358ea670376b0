WITH s AS (SELECT funcionario_id, count(*) AS n, sum(valor_total) AS v FROM vendas
           WHERE status = 'Concluída' AND data_venda >= TIMESTAMP '2025-01-01 00:00:00'
             AND data_venda <= TIMESTAMP '2025-12-31 23:59:59' GROUP BY funcionario_id),
r AS (SELECT f.id, f.nome, f.cargo, f.foto_url, coalesce(s.n, 0) AS total_vendas,
             coalesce(s.v, 0) AS valor_total_vendas,
             CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(coalesce(s.v, 0) AS DOUBLE) / s.n ELSE 0.0 END AS ticket_medio
      FROM funcionarios f LEFT JOIN s ON s.funcionario_id = f.id WHERE f.ativo)
SELECT *, CAST(row_number() OVER (ORDER BY valor_total_vendas DESC, id) AS INTEGER) AS posicao FROM r
