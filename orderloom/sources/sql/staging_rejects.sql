SELECT * FROM {staged_with_reasons} WHERE null_columns <> ''
