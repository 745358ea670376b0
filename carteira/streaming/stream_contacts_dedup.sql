SELECT DISTINCT * FROM contatos
