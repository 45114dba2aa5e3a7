SELECT * FROM config_sheets QUALIFY row_id = max(row_id) OVER (PARTITION BY sheet, live_ops_id, row_key)
