SELECT * FROM locations WHERE lat < -90 OR lat > 90
