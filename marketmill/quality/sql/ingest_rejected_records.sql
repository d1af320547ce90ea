SELECT file_name, record_no, rejection, record_text FROM screened_records WHERE rejection IS NOT NULL
