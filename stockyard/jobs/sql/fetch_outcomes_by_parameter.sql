SELECT CASE WHEN instr(url, 'period=') > 0 THEN nullif(split_part(substr(url, instr(url, 'period=') + 7), '&', 1), '') END AS period, status, count(*) AS requests FROM fetch_log GROUP BY 1, 2
