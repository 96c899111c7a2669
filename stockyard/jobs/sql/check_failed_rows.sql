SELECT count(*) FILTER (WHERE "Close" < 0) AS failed_rows, count(*) FILTER (WHERE "Close" < 0) = 0 AS passed FROM bars
