WITH d AS (SELECT i.produto_id, sum(i.quantidade) AS q FROM itens_venda i JOIN vendas v ON v.id = i.venda_id
           WHERE v.status = 'Concluída' AND i.produto_id IS NOT NULL GROUP BY i.produto_id)
SELECT p.id, CAST(CAST(p.estoque_atual AS BIGINT) - coalesce(d.q, 0) AS BIGINT) AS estoque_atual FROM produtos p LEFT JOIN d ON d.produto_id = p.id
