SELECT * EXCLUDE (source, clean_status) REPLACE (clean_status AS order_status) FROM {sources_conformed} WHERE source = 'ext'
