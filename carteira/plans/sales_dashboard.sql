WITH m AS (SELECT * FROM vendas WHERE data_venda >= TIMESTAMP '2026-03-01 00:00:00' AND data_venda < TIMESTAMP '2026-04-01 00:00:00'),
live AS (SELECT * FROM m WHERE status IS NOT NULL AND status <> 'Cancelada'),
k AS (SELECT count(*) AS total_vendas_mes, coalesce(sum(valor_total), 0) AS receita_mes,
             CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(valor_total), 0) AS DOUBLE) / count(*) ELSE 0.0 END AS ticket_medio
      FROM live),
g AS (SELECT coalesce(sum(valor_meta), 0) AS meta_receita FROM metas WHERE status = 'Ativa' AND tipo = 'Receita'
      AND data_inicio <= DATE '2026-03-15' AND data_fim >= DATE '2026-03-15'),
o AS (SELECT (SELECT count(*) FROM produtos WHERE ativo AND estoque_atual <= estoque_minimo) AS produtos_estoque_baixo,
             (SELECT count(*) FROM funcionarios WHERE ativo) AS funcionarios_ativos),
per AS (SELECT funcionario_id, count(*) AS n, sum(valor_total) AS v FROM live GROUP BY funcionario_id),
staff AS (SELECT f.id, f.nome, coalesce(per.n, 0) AS total, coalesce(per.v, 0) AS valor
          FROM funcionarios f LEFT JOIN per ON per.funcionario_id = f.id WHERE f.ativo),
best AS (SELECT {'id': id, 'nome': nome, 'valor_total': valor} AS funcionario_do_mes FROM staff ORDER BY valor DESC, id LIMIT 1),
tr AS (SELECT coalesce(list({'mes': mes, 'total': n, 'receita': r} ORDER BY mes), []) AS vendas_por_mes
       FROM (SELECT strftime(data_venda, '%Y-%m') AS mes, count(*) AS n, coalesce(sum(valor_total), 0) AS r FROM vendas
             WHERE status IS NOT NULL AND status <> 'Cancelada' AND data_venda >= TIMESTAMP '2025-03-15 00:00:00'
             GROUP BY 1) x),
byname AS (SELECT coalesce(list({'nome': nome, 'total': t, 'valor': v} ORDER BY v DESC, nome), []) AS vendas_por_funcionario
           FROM (SELECT nome, CAST(sum(total) AS BIGINT) AS t, sum(valor) AS v FROM staff GROUP BY nome) x),
st AS (SELECT coalesce(list({'status': status, 'count': n} ORDER BY status NULLS FIRST), []) AS status_vendas
       FROM (SELECT status, count(*) AS n FROM m GROUP BY status) x)
SELECT k.total_vendas_mes, k.receita_mes, k.ticket_medio, g.meta_receita,
       CASE WHEN g.meta_receita > 0 THEN sign(CAST(k.receita_mes * 100 AS BIGINT)) * ((2000 * abs(CAST(k.receita_mes * 100 AS BIGINT))
            + CAST(g.meta_receita * 100 AS BIGINT)) // (2 * CAST(g.meta_receita * 100 AS BIGINT))) / 10.0 ELSE 0.0 END AS percentual_meta_receita,
       o.produtos_estoque_baixo, o.funcionarios_ativos, (SELECT funcionario_do_mes FROM best) AS funcionario_do_mes,
       tr.vendas_por_mes, byname.vendas_por_funcionario, st.status_vendas
FROM k, g, o, tr, byname, st
