SELECT venue AS value, count(*) AS row_count FROM ticks GROUP BY venue
