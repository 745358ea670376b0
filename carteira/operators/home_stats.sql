WITH j AS (SELECT s.id FROM servicos s JOIN clientes c ON c.id = s.cliente_id)
SELECT (SELECT count(*) FROM clientes) AS total_clientes, (SELECT count(*) FROM j) AS total_servicos,
       (SELECT coalesce(sum(valor_recebido), 0) FROM financeiro WHERE servico_id IN (SELECT id FROM j)) AS total_recebido
