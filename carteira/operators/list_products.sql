SELECT * FROM produtos WHERE ativo AND (nome ILIKE '%usb%' OR codigo_barras ILIKE '%usb%') AND categoria ILIKE '%ES%'
