SELECT * FROM {new_source_gaps} WHERE null_columns <> ''
