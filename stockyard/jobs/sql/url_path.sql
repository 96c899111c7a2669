SELECT request_id, url, split_part(CASE WHEN instr(replace(replace(url, 'http://', ''), 'https://', ''), '/') > 0 THEN substr(replace(replace(url, 'http://', ''), 'https://', ''), instr(replace(replace(url, 'http://', ''), 'https://', ''), '/') + 1)
  WHEN instr(replace(replace(url, 'http://', ''), 'https://', ''), '?') > 0 THEN substr(replace(replace(url, 'http://', ''), 'https://', ''), instr(replace(replace(url, 'http://', ''), 'https://', ''), '?')) ELSE replace(replace(url, 'http://', ''), 'https://', '') END, '?', 1) AS url_path FROM fetch_log
