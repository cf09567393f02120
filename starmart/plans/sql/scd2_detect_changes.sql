WITH counted AS (
    SELECT DISTINCT ON (change_id) * FROM employee_change
    WHERE employeeid IN (SELECT employeeid FROM src_employee)
), seq AS (
    SELECT employeeid, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at, title, address, 0 AS kind
    FROM src_employee
    UNION ALL
    SELECT employeeid, change_id, changed_at, title, address, 1 FROM counted
), flagged AS (
    SELECT *, LAG(title) OVER w AS pt, LAG(address) OVER w AS pa
    FROM seq WINDOW w AS (PARTITION BY employeeid ORDER BY kind, changed_at, change_id)
)
SELECT change_id, employeeid, changed_at,
       COALESCE((pt IS NOT NULL AND title IS NOT NULL AND pt <> title)
             OR (pa IS NOT NULL AND address IS NOT NULL AND pa <> address), FALSE) AS is_change
FROM flagged WHERE kind = 1
