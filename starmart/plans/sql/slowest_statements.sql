SELECT query, SUM(plan_time_ms) AS total_time, SUM(plan_time_ms) / COUNT(*) AS avg_time
FROM statement_log
GROUP BY query
ORDER BY avg_time DESC NULLS FIRST, total_time DESC NULLS FIRST
