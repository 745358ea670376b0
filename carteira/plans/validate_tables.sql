SELECT * FROM (
SELECT 'clientes' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM clientes WHERE id IS NULL
UNION ALL SELECT 'clientes' AS tabela, 'nome' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM clientes WHERE nome IS NULL
UNION ALL SELECT 'clientes', 'nome', 'length', count(*) FROM clientes WHERE length(nome) > 255
UNION ALL SELECT 'clientes', 'documento', 'length', count(*) FROM clientes WHERE length(documento) > 100
UNION ALL SELECT 'clientes', 'whatsapp', 'length', count(*) FROM clientes WHERE length(whatsapp) > 50
UNION ALL SELECT 'clientes', 'email', 'length', count(*) FROM clientes WHERE length(email) > 255
UNION ALL SELECT 'clientes', 'id', 'unique', count(*) FROM clientes WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM clientes) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'servicos' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM servicos WHERE id IS NULL
UNION ALL SELECT 'servicos' AS tabela, 'titulo' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM servicos WHERE titulo IS NULL
UNION ALL SELECT 'servicos', 'titulo', 'length', count(*) FROM servicos WHERE length(titulo) > 255
UNION ALL SELECT 'servicos', 'status', 'length', count(*) FROM servicos WHERE length(status) > 50
UNION ALL SELECT 'servicos', 'id', 'unique', count(*) FROM servicos WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM servicos) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'servicos', 'cliente_id', 'foreign_key', count(*) FROM servicos x WHERE cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes p WHERE p.id = x.cliente_id)
UNION ALL SELECT 'financeiro' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM financeiro WHERE id IS NULL
UNION ALL SELECT 'financeiro', 'metodo_pagamento', 'length', count(*) FROM financeiro WHERE length(metodo_pagamento) > 100
UNION ALL SELECT 'financeiro', 'id', 'unique', count(*) FROM financeiro WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM financeiro) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'financeiro', 'servico_id', 'foreign_key', count(*) FROM financeiro x WHERE servico_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM servicos p WHERE p.id = x.servico_id)
UNION ALL SELECT 'usuarios' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM usuarios WHERE id IS NULL
UNION ALL SELECT 'usuarios' AS tabela, 'nome' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM usuarios WHERE nome IS NULL
UNION ALL SELECT 'usuarios', 'nome', 'length', count(*) FROM usuarios WHERE length(nome) > 255
UNION ALL SELECT 'usuarios' AS tabela, 'email' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM usuarios WHERE email IS NULL
UNION ALL SELECT 'usuarios', 'email', 'length', count(*) FROM usuarios WHERE length(email) > 255
UNION ALL SELECT 'usuarios' AS tabela, 'senha_hash' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM usuarios WHERE senha_hash IS NULL
UNION ALL SELECT 'usuarios', 'senha_hash', 'length', count(*) FROM usuarios WHERE length(senha_hash) > 255
UNION ALL SELECT 'usuarios', 'id', 'unique', count(*) FROM usuarios WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM usuarios) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'usuarios', 'email', 'unique', count(*) FROM usuarios WHERE email IN (SELECT email FROM (SELECT DISTINCT * FROM usuarios) d WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'funcionarios' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM funcionarios WHERE id IS NULL
UNION ALL SELECT 'funcionarios' AS tabela, 'nome' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM funcionarios WHERE nome IS NULL
UNION ALL SELECT 'funcionarios', 'nome', 'length', count(*) FROM funcionarios WHERE length(nome) > 255
UNION ALL SELECT 'funcionarios', 'cargo', 'length', count(*) FROM funcionarios WHERE length(cargo) > 255
UNION ALL SELECT 'funcionarios', 'telefone', 'length', count(*) FROM funcionarios WHERE length(telefone) > 50
UNION ALL SELECT 'funcionarios', 'email', 'length', count(*) FROM funcionarios WHERE length(email) > 255
UNION ALL SELECT 'funcionarios', 'foto_url', 'length', count(*) FROM funcionarios WHERE length(foto_url) > 500
UNION ALL SELECT 'funcionarios', 'id', 'unique', count(*) FROM funcionarios WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM funcionarios) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'funcionarios', 'usuario_id', 'foreign_key', count(*) FROM funcionarios x WHERE usuario_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM usuarios p WHERE p.id = x.usuario_id)
UNION ALL SELECT 'produtos' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM produtos WHERE id IS NULL
UNION ALL SELECT 'produtos' AS tabela, 'nome' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM produtos WHERE nome IS NULL
UNION ALL SELECT 'produtos', 'nome', 'length', count(*) FROM produtos WHERE length(nome) > 255
UNION ALL SELECT 'produtos', 'categoria', 'length', count(*) FROM produtos WHERE length(categoria) > 255
UNION ALL SELECT 'produtos', 'unidade', 'length', count(*) FROM produtos WHERE length(unidade) > 50
UNION ALL SELECT 'produtos', 'codigo_barras', 'length', count(*) FROM produtos WHERE length(codigo_barras) > 100
UNION ALL SELECT 'produtos', 'id', 'unique', count(*) FROM produtos WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM produtos) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'vendas' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM vendas WHERE id IS NULL
UNION ALL SELECT 'vendas', 'metodo_pagamento', 'length', count(*) FROM vendas WHERE length(metodo_pagamento) > 100
UNION ALL SELECT 'vendas', 'status', 'length', count(*) FROM vendas WHERE length(status) > 50
UNION ALL SELECT 'vendas', 'id', 'unique', count(*) FROM vendas WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM vendas) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'vendas', 'funcionario_id', 'foreign_key', count(*) FROM vendas x WHERE funcionario_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM funcionarios p WHERE p.id = x.funcionario_id)
UNION ALL SELECT 'vendas', 'cliente_id', 'foreign_key', count(*) FROM vendas x WHERE cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes p WHERE p.id = x.cliente_id)
UNION ALL SELECT 'itens_venda' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM itens_venda WHERE id IS NULL
UNION ALL SELECT 'itens_venda', 'id', 'unique', count(*) FROM itens_venda WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM itens_venda) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'itens_venda', 'venda_id', 'foreign_key', count(*) FROM itens_venda x WHERE venda_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vendas p WHERE p.id = x.venda_id)
UNION ALL SELECT 'itens_venda', 'produto_id', 'foreign_key', count(*) FROM itens_venda x WHERE produto_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM produtos p WHERE p.id = x.produto_id)
UNION ALL SELECT 'metas' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM metas WHERE id IS NULL
UNION ALL SELECT 'metas' AS tabela, 'tipo' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM metas WHERE tipo IS NULL
UNION ALL SELECT 'metas', 'tipo', 'length', count(*) FROM metas WHERE length(tipo) > 100
UNION ALL SELECT 'metas', 'periodo', 'length', count(*) FROM metas WHERE length(periodo) > 50
UNION ALL SELECT 'metas', 'status', 'length', count(*) FROM metas WHERE length(status) > 50
UNION ALL SELECT 'metas', 'id', 'unique', count(*) FROM metas WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM metas) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'metas', 'funcionario_id', 'foreign_key', count(*) FROM metas x WHERE funcionario_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM funcionarios p WHERE p.id = x.funcionario_id)
UNION ALL SELECT 'leads' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM leads WHERE id IS NULL
UNION ALL SELECT 'leads' AS tabela, 'titulo' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM leads WHERE titulo IS NULL
UNION ALL SELECT 'leads', 'titulo', 'length', count(*) FROM leads WHERE length(titulo) > 255
UNION ALL SELECT 'leads', 'estagio', 'length', count(*) FROM leads WHERE length(estagio) > 50
UNION ALL SELECT 'leads', 'origem', 'length', count(*) FROM leads WHERE length(origem) > 100
UNION ALL SELECT 'leads', 'id', 'unique', count(*) FROM leads WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM leads) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'leads', 'cliente_id', 'foreign_key', count(*) FROM leads x WHERE cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes p WHERE p.id = x.cliente_id)
UNION ALL SELECT 'leads', 'responsavel_id', 'foreign_key', count(*) FROM leads x WHERE responsavel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM funcionarios p WHERE p.id = x.responsavel_id)
UNION ALL SELECT 'contatos' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM contatos WHERE id IS NULL
UNION ALL SELECT 'contatos' AS tabela, 'tipo' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM contatos WHERE tipo IS NULL
UNION ALL SELECT 'contatos', 'tipo', 'length', count(*) FROM contatos WHERE length(tipo) > 50
UNION ALL SELECT 'contatos', 'assunto', 'length', count(*) FROM contatos WHERE length(assunto) > 255
UNION ALL SELECT 'contatos', 'resultado', 'length', count(*) FROM contatos WHERE length(resultado) > 255
UNION ALL SELECT 'contatos', 'proximo_passo', 'length', count(*) FROM contatos WHERE length(proximo_passo) > 255
UNION ALL SELECT 'contatos', 'id', 'unique', count(*) FROM contatos WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM contatos) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'contatos', 'cliente_id', 'foreign_key', count(*) FROM contatos x WHERE cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes p WHERE p.id = x.cliente_id)
UNION ALL SELECT 'contatos', 'funcionario_id', 'foreign_key', count(*) FROM contatos x WHERE funcionario_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM funcionarios p WHERE p.id = x.funcionario_id)
UNION ALL SELECT 'tickets' AS tabela, 'id' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM tickets WHERE id IS NULL
UNION ALL SELECT 'tickets' AS tabela, 'titulo' AS coluna, 'not_null' AS regra, count(*) AS linhas FROM tickets WHERE titulo IS NULL
UNION ALL SELECT 'tickets', 'titulo', 'length', count(*) FROM tickets WHERE length(titulo) > 255
UNION ALL SELECT 'tickets', 'prioridade', 'length', count(*) FROM tickets WHERE length(prioridade) > 50
UNION ALL SELECT 'tickets', 'status', 'length', count(*) FROM tickets WHERE length(status) > 50
UNION ALL SELECT 'tickets', 'id', 'unique', count(*) FROM tickets WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM tickets) d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'tickets', 'cliente_id', 'foreign_key', count(*) FROM tickets x WHERE cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes p WHERE p.id = x.cliente_id)
UNION ALL SELECT 'tickets', 'funcionario_id', 'foreign_key', count(*) FROM tickets x WHERE funcionario_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM funcionarios p WHERE p.id = x.funcionario_id)
) v WHERE linhas > 0
