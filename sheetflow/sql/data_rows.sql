listed AS (
    SELECT file_path, file_name AS archivo, size_bytes, decode_error
    FROM workbook_files
    WHERE folder = 'datos_entrada' AND suffix(file_name, '.xlsx') AND NOT starts_with(file_name, '.')
),
read_files AS (
    SELECT * FROM listed
    WHERE NOT starts_with(archivo, '_') AND size_bytes <> 0 AND decode_error IS NULL
),
sheet AS (
    SELECT s.file_path, f.archivo, s.row_num, s.cells
    FROM sheet_rows s JOIN read_files f USING (file_path)
    WHERE s.sheet_no = 1
),
bounds AS (
    SELECT file_path, archivo, min(row_num) AS header_row, max(row_num) AS last_row
    FROM sheet
    WHERE row_num > 8 AND len(list_filter(cells, lambda x: coalesce(trim(x, ' ' || chr(9)), '') <> '')) > 0
    GROUP BY file_path, archivo
),
header AS (
    SELECT b.file_path, b.archivo, b.header_row, b.last_row,
           list_transform(s.cells, lambda x: nullif(trim(x, ' ' || chr(9)), '')) AS hdr
    FROM bounds b JOIN sheet s ON s.file_path = b.file_path AND s.row_num = b.header_row
),
data_rows AS (
    SELECT h.archivo, g.r - h.header_row AS _row, s.cells, h.hdr
    FROM header h
    CROSS JOIN LATERAL (SELECT unnest(range(h.header_row + 1, h.last_row + 1)) AS r) g
    LEFT JOIN sheet s ON s.file_path = h.file_path AND s.row_num = g.r
),
