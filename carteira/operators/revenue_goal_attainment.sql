WITH r AS (SELECT coalesce(sum(valor_total), 0) AS receita_mes FROM vendas WHERE status IS NOT NULL AND status <> 'Cancelada' AND data_venda >= TIMESTAMP '2026-03-01 00:00:00' AND data_venda < TIMESTAMP '2026-04-01 00:00:00'),
m AS (SELECT coalesce(sum(valor_meta), 0) AS meta_receita FROM metas WHERE status = 'Ativa' AND tipo = 'Receita'
      AND data_inicio <= DATE '2026-03-15' AND data_fim >= DATE '2026-03-15')
SELECT receita_mes, meta_receita, CASE WHEN meta_receita > 0 THEN CASE WHEN receita_mes IS NULL THEN NULL ELSE sign(CAST(receita_mes * 100 AS BIGINT)) * ((2000 * abs(CAST(receita_mes * 100 AS BIGINT)) + CAST(meta_receita * 100 AS BIGINT)) // (2 * CAST(meta_receita * 100 AS BIGINT))) / 10.0 END ELSE 0.0 END AS percentual_meta_receita FROM r, m
