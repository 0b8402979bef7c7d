SELECT * EXCLUDE (record_no, file_id) FROM ${accepted_records}
