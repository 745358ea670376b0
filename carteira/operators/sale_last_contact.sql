SELECT v.id, v.cliente_id, v.data_venda, c.id AS contato_id, c.tipo, c.funcionario_id, c.data_contato,
       CAST(floor(epoch_us(v.data_venda - c.data_contato) / 86400000000) AS INTEGER) AS dias
FROM vendas v LEFT JOIN (SELECT DISTINCT * FROM contatos) c
  ON c.cliente_id = v.cliente_id AND c.data_contato <= v.data_venda
QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY c.data_contato DESC NULLS LAST, c.id DESC) = 1
