SELECT * EXCLUDE header FROM file_records
