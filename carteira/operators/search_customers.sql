SELECT * FROM clientes WHERE nome ILIKE '%fábio%' OR documento ILIKE '%fábio%'
