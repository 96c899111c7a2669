SELECT request_id, url, CASE WHEN instr(url, 'period=') > 0 THEN nullif(split_part(substr(url, instr(url, 'period=') + 7), '&', 1), '') END AS url_parameter FROM fetch_log
