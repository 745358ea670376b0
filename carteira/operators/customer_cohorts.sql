WITH c AS (SELECT cliente_id, date_trunc('month', data_venda) AS mes, valor_total FROM vendas
           WHERE status <> 'Cancelada' AND cliente_id IS NOT NULL AND data_venda IS NOT NULL),
f AS (SELECT cliente_id, min(mes) AS coorte FROM c GROUP BY cliente_id)
SELECT strftime(coorte, '%Y-%m') AS coorte, CAST(date_diff('month', coorte, mes) AS INTEGER) AS meses,
       (SELECT count(*) FROM f g WHERE g.coorte = f.coorte) AS tamanho,
       count(DISTINCT cliente_id) AS clientes, coalesce(sum(valor_total), 0) AS valor_total
FROM c JOIN f USING (cliente_id) GROUP BY f.coorte, mes
