SELECT DISTINCT * EXCLUDE (source) FROM {delivered_rows} WHERE source = 'src2'
