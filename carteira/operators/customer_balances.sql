WITH j AS (SELECT cliente_id, count(*) AS qt, sum(valor_total) AS vt,
                  count(*) FILTER (WHERE status = 'Finalizado') AS qr, sum(valor_total) FILTER (WHERE status = 'Finalizado') AS vr,
                  count(*) FILTER (WHERE status IN ('Pendente', 'Em Produção')) AS qp,
                  sum(valor_total) FILTER (WHERE status IN ('Pendente', 'Em Produção')) AS vp
           FROM servicos GROUP BY cliente_id)
SELECT c.id AS cliente_id, coalesce(qt, 0) AS qtd_total, coalesce(vt, 0) AS valor_total,
       coalesce(qr, 0) AS qtd_recebido, coalesce(vr, 0) AS valor_recebido,
       coalesce(qp, 0) AS qtd_pendente, coalesce(vp, 0) AS valor_pendente
FROM clientes c LEFT JOIN j ON j.cliente_id = c.id
