SELECT DISTINCT * EXCLUDE (source) FROM {delivered_rows}
