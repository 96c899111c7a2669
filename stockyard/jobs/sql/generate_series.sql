SELECT CAST(generate_series AS BIGINT) AS generated_number FROM generate_series(1, (SELECT max(rows_returned) FROM fetch_log))
