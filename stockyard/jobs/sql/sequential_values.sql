SELECT tick_id, previous_tick_id FROM (SELECT tick_id, lag(tick_id) OVER (ORDER BY tick_id) AS previous_tick_id FROM ticks) WHERE tick_id <> previous_tick_id + 1
