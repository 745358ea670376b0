SELECT * FROM (SELECT f.id, f.servico_id, f.valor_recebido, f.metodo_pagamento, f.data_pagamento,
         s.titulo AS servico_titulo, s.status AS servico_status, s.descricao, c.nome AS cliente_nome, c.id AS cliente_id
  FROM financeiro f JOIN servicos s ON s.id = f.servico_id JOIN clientes c ON c.id = s.cliente_id
  WHERE f.data_pagamento >= TIMESTAMP '2025-01-01 00:00:00' AND f.data_pagamento <= TIMESTAMP '2025-06-30 23:59:59'
    AND f.metodo_pagamento = 'Pix') r
