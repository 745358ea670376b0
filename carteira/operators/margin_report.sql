WITH l AS (SELECT p.categoria, v.funcionario_id, strftime(v.data_venda, '%Y-%m') AS mes, i.subtotal,
                  i.quantidade * p.custo AS custo, i.subtotal IS NOT NULL AND i.quantidade * p.custo IS NOT NULL AS certo
           FROM itens_venda i JOIN vendas v ON v.id = i.venda_id LEFT JOIN produtos p ON p.id = i.produto_id
           WHERE v.status <> 'Cancelada')
SELECT grouping(categoria) = 1 AS total_categoria, grouping(funcionario_id) = 1 AS total_funcionario,
       grouping(mes) = 1 AS total_mes, categoria, funcionario_id, mes, count(*) AS itens,
       count(*) FILTER (NOT certo) AS sem_custo, coalesce(sum(subtotal) FILTER (certo), 0) AS receita,
       coalesce(sum(custo) FILTER (certo), 0) AS custo,
       coalesce(sum(subtotal - custo) FILTER (certo), 0) AS margem
FROM l GROUP BY CUBE (categoria, funcionario_id, mes)
HAVING count(*) > 0
