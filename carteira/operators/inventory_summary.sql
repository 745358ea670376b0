SELECT categoria, count(*) AS total_produtos, CAST(coalesce(sum(estoque_atual), 0) AS BIGINT) AS estoque_total,
       coalesce(sum(estoque_atual * preco), 0) AS valor_estoque,
       count(*) FILTER (WHERE estoque_atual <= estoque_minimo) AS alertas
FROM produtos WHERE ativo GROUP BY categoria
