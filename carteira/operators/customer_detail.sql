WITH j AS (SELECT cliente_id, list({'id': id, 'cliente_id': cliente_id, 'titulo': titulo, 'descricao': descricao,
                                    'valor_total': valor_total, 'prazo_entrega': prazo_entrega, 'status': status,
                                    'criado_em': criado_em} ORDER BY prazo_entrega DESC NULLS FIRST, id) AS servicos
           FROM servicos WHERE cliente_id IS NOT NULL GROUP BY cliente_id),
p AS (SELECT s.cliente_id, list({'id': f.id, 'servico_id': f.servico_id, 'valor_recebido': f.valor_recebido,
                                 'metodo_pagamento': f.metodo_pagamento, 'data_pagamento': f.data_pagamento}
                                ORDER BY f.data_pagamento DESC NULLS FIRST, f.id) AS pagamentos
      FROM financeiro f JOIN servicos s ON s.id = f.servico_id WHERE s.cliente_id IS NOT NULL GROUP BY s.cliente_id)
SELECT c.id, c.nome, c.documento, c.whatsapp, c.email, coalesce(j.servicos, []) AS servicos,
       coalesce(p.pagamentos, []) AS pagamentos
FROM clientes c LEFT JOIN j ON j.cliente_id = c.id LEFT JOIN p ON p.cliente_id = c.id
