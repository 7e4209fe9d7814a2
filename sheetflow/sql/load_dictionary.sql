SELECT entry_row::BIGINT AS entry_row,
       nullif(trim(articulo::VARCHAR, ' ' || chr(9)), '') AS articulo_original,
       nullif(trim(codigo::VARCHAR, ' ' || chr(9)), '') AS codigo_iglobal
FROM article_dictionary
