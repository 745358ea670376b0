SELECT id, nome FROM clientes
