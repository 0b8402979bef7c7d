SELECT table_name, column_name, row_key FROM ${tested_values} WHERE is_missing
