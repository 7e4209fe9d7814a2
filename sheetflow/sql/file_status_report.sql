WITH @data_rows
SELECT l.archivo,
       CASE WHEN starts_with(l.archivo, '_') OR l.size_bytes = 0 THEN 'skipped'
            WHEN l.decode_error IS NOT NULL THEN 'failed' ELSE 'read' END AS status,
       CASE WHEN NOT starts_with(l.archivo, '_') AND l.size_bytes <> 0 AND l.decode_error IS NULL
            THEN coalesce(b.last_row - b.header_row, 0)::BIGINT END AS n_rows,
       CASE WHEN starts_with(l.archivo, '_') THEN 'name starts with ''_'''
            WHEN l.size_bytes = 0 THEN 'zero-byte file'
            WHEN l.decode_error IS NOT NULL THEN 'decode failed: ' || l.decode_error END AS reason
FROM listed l LEFT JOIN bounds b USING (file_path)
