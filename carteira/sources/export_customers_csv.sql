SELECT CAST(id AS VARCHAR) AS "ID", coalesce(nome, '') AS "Nome", coalesce(documento, '') AS "Documento",
       coalesce(whatsapp, '') AS "WhatsApp", coalesce(email, '') AS "Email"
FROM clientes
