WITH j AS (SELECT cliente_id, count(*) AS n, sum(valor_total) AS v FROM servicos GROUP BY cliente_id),
p AS (SELECT s.cliente_id, sum(f.valor_recebido) AS r FROM financeiro f JOIN servicos s ON s.id = f.servico_id GROUP BY s.cliente_id),
v AS (SELECT cliente_id, count(*) AS n, sum(valor_total) AS v FROM vendas WHERE status IS NOT NULL AND status <> 'Cancelada' GROUP BY cliente_id),
l AS (SELECT cliente_id, count(*) AS n FROM leads WHERE estagio IS NOT NULL AND estagio NOT IN ('Ganho', 'Perdido') GROUP BY cliente_id),
t AS (SELECT cliente_id, count(*) AS n FROM tickets WHERE status IN ('Aberto', 'Em Andamento') GROUP BY cliente_id),
k AS (SELECT cliente_id, max(data_contato) AS u FROM contatos GROUP BY cliente_id)
SELECT c.id AS cliente_id, c.nome, coalesce(j.n, 0) AS servicos_qtd, coalesce(j.v, 0) AS servicos_valor,
       coalesce(p.r, 0) AS recebido, coalesce(v.n, 0) AS vendas_qtd, coalesce(v.v, 0) AS vendas_valor,
       coalesce(l.n, 0) AS leads_abertos, coalesce(t.n, 0) AS tickets_abertos, k.u AS ultimo_contato
FROM clientes c LEFT JOIN j ON j.cliente_id = c.id LEFT JOIN p ON p.cliente_id = c.id LEFT JOIN v ON v.cliente_id = c.id
LEFT JOIN l ON l.cliente_id = c.id LEFT JOIN t ON t.cliente_id = c.id LEFT JOIN k ON k.cliente_id = c.id
