WITH l AS (SELECT venda_id, sum(subtotal) AS s FROM itens_venda GROUP BY venda_id),
x AS (SELECT v.id AS venda_id, v.valor_total, coalesce(l.s, 0) AS soma_itens, v.desconto,
             v.valor_total - (coalesce(l.s, 0) - coalesce(v.desconto, 0)) AS diferenca
      FROM vendas v LEFT JOIN l ON l.venda_id = v.id)
SELECT * FROM x WHERE valor_total IS NULL OR diferenca <> 0
