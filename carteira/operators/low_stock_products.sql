SELECT id, nome, categoria, estoque_atual, estoque_minimo, unidade FROM produtos WHERE ativo AND estoque_atual <= estoque_minimo
