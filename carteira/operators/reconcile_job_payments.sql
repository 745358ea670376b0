WITH p AS (SELECT *, servico_id IS NOT NULL AND valor_recebido IS NOT NULL AND metodo_pagamento IS NOT NULL
                     AND data_pagamento IS NOT NULL AND row_number() OVER (
                         PARTITION BY servico_id, valor_recebido, metodo_pagamento, data_pagamento ORDER BY id) > 1 AS dup
           FROM financeiro)
SELECT s.id AS servico_id, s.cliente_id, s.valor_total, count(p.id) FILTER (NOT dup) AS pagamentos,
       coalesce(sum(valor_recebido) FILTER (NOT dup), 0) AS recebido, count(p.id) FILTER (dup) AS duplicados,
       coalesce(sum(valor_recebido) FILTER (dup), 0) AS valor_duplicado,
       coalesce(s.valor_total, 0) - coalesce(sum(valor_recebido) FILTER (NOT dup), 0) AS saldo
FROM servicos s LEFT JOIN p ON p.servico_id = s.id
GROUP BY s.id, s.cliente_id, s.valor_total
