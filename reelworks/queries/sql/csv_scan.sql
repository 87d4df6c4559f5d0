SELECT * FROM file_records
