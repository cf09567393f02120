SELECT query, COUNT(*) AS calls FROM statement_log GROUP BY query ORDER BY calls DESC
