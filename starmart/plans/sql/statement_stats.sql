SELECT query, COUNT(*) AS calls, SUM(plan_time_ms) AS total_plan_time
FROM statement_log
GROUP BY query
