SELECT DISTINCT categoria FROM produtos WHERE ativo AND categoria IS NOT NULL AND categoria <> ''
