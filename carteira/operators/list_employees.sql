SELECT * FROM funcionarios WHERE ativo AND cargo ILIKE '%vend%'
