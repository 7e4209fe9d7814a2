WITH @data_rows
SELECT file_path, archivo FROM listed
