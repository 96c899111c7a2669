SELECT *, md5(coalesce(symbol, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime("Date", '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us("Date") % 1000000 <> 0 THEN rtrim('.' || lpad(CAST(epoch_us("Date") % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END, '_dbt_utils_surrogate_key_null_')) AS row_key FROM bars
