WITH j AS (SELECT s.*, c.nome AS cliente_nome FROM servicos s JOIN clientes c ON c.id = s.cliente_id
           WHERE s.criado_em >= TIMESTAMP '2024-01-01 00:00:00' AND s.criado_em <= TIMESTAMP '2025-12-31 23:59:59'),
p AS (SELECT servico_id, sum(valor_recebido) AS pago FROM financeiro GROUP BY servico_id),
summary AS (SELECT count(*) AS total_servicos, coalesce(sum(j.valor_total), 0) AS valor_total_contratos,
                   count(*) FILTER (WHERE j.status = 'Finalizado') AS servicos_pagos,
                   count(*) FILTER (WHERE j.status = 'Pendente') AS servicos_pendentes,
                   coalesce(sum(p.pago), 0) AS total_recebido,
                   coalesce(sum(j.valor_total), 0) - coalesce(sum(p.pago), 0) AS total_pendente
            FROM j LEFT JOIN p ON p.servico_id = j.id),
st AS (SELECT coalesce(list({'status': status, 'quantidade': q, 'valor': v} ORDER BY status NULLS FIRST), []) AS por_status
       FROM (SELECT status, count(*) AS q, coalesce(sum(valor_total), 0) AS v FROM j GROUP BY status) x),
top AS (SELECT coalesce(list({'nome': cliente_nome, 'total_servicos': n, 'valor_total': v} ORDER BY v DESC, cliente_nome), []) AS top_clientes
        FROM (SELECT cliente_nome, count(*) AS n, coalesce(sum(valor_total), 0) AS v FROM j GROUP BY cliente_nome
              ORDER BY v DESC, cliente_nome LIMIT 10) x),
met AS (SELECT coalesce(list({'metodo_pagamento': metodo_pagamento, 'quantidade': q, 'total': v}
                             ORDER BY metodo_pagamento NULLS FIRST), []) AS por_metodo
        FROM (SELECT metodo_pagamento, count(*) AS q, coalesce(sum(valor_recebido), 0) AS v FROM financeiro
              WHERE servico_id IN (SELECT id FROM j) GROUP BY metodo_pagamento) x)
SELECT summary.*, st.por_status, top.top_clientes, met.por_metodo FROM summary, st, top, met
