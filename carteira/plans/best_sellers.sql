WITH p(inicio, fim) AS (VALUES ('2025-01', '2025-12'), ('2025-11', '2026-01'), ('2026-06', '2026-06')),
s AS (SELECT inicio, fim, produto_id, CAST(sum(quantidade) AS BIGINT) AS quantidade
      FROM itens_venda i JOIN vendas v ON v.id = i.venda_id
      JOIN p ON strftime(v.data_venda, '%Y-%m') BETWEEN inicio AND fim
      WHERE v.status <> 'Cancelada' AND produto_id IS NOT NULL GROUP BY ALL)
SELECT inicio, fim, row_number() OVER (PARTITION BY inicio, fim ORDER BY quantidade DESC, produto_id) AS posicao,
       produto_id, quantidade
FROM s WHERE quantidade > 0 QUALIFY posicao <= 20
