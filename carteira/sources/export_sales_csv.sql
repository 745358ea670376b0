SELECT CAST(v.id AS VARCHAR) AS "ID", coalesce(c.nome, '') AS "Cliente", coalesce(f.nome, '') AS "Funcionário",
       coalesce(strftime(v.data_venda, '%Y-%m-%d'), '') AS "Data",
       coalesce(CAST(v.valor_total AS VARCHAR), '') AS "Valor Total", coalesce(CAST(v.desconto AS VARCHAR), '') AS "Desconto",
       coalesce(v.metodo_pagamento, '') AS "Método Pagamento", coalesce(v.status, '') AS "Status"
FROM vendas v LEFT JOIN clientes c ON c.id = v.cliente_id LEFT JOIN funcionarios f ON f.id = v.funcionario_id
