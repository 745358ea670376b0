WITH s AS (SELECT funcionario_id, count(*) AS n, sum(valor_total) AS v FROM vendas
           WHERE status = 'Concluída' GROUP BY funcionario_id),
g AS (SELECT funcionario_id,
             list({'id': id, 'tipo': tipo, 'valor_meta': valor_meta, 'valor_alcancado': valor_alcancado,
                   'data_inicio': data_inicio, 'data_fim': data_fim,
                   'percentual': CASE WHEN valor_meta > 0 THEN CASE WHEN valor_alcancado IS NULL THEN NULL ELSE
                       sign(CAST(valor_alcancado * 100 AS BIGINT)) * ((2000 * abs(CAST(valor_alcancado * 100 AS BIGINT))
                       + CAST(valor_meta * 100 AS BIGINT)) // (2 * CAST(valor_meta * 100 AS BIGINT))) / 10.0 END ELSE 0.0 END}
                  ORDER BY data_fim DESC NULLS FIRST, id) AS metas
      FROM metas WHERE status = 'Ativa' AND funcionario_id IS NOT NULL GROUP BY funcionario_id)
SELECT f.id, f.nome, f.cargo, f.ativo, coalesce(s.n, 0) AS total_vendas, coalesce(s.v, 0) AS valor_total_vendas,
       CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(coalesce(s.v, 0) AS DOUBLE) / s.n ELSE 0.0 END AS ticket_medio,
       coalesce(g.metas, []) AS metas
FROM funcionarios f LEFT JOIN s ON s.funcionario_id = f.id LEFT JOIN g ON g.funcionario_id = f.id
