WITH @data_rows
SELECT f.archivo, coalesce(b.last_row - b.header_row, 0)::BIGINT AS registros
FROM read_files f LEFT JOIN bounds b USING (file_path)
