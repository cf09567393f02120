WITH RECURSIVE links AS (
    SELECT e.employeeid, CASE WHEN m.employeeid IS NOT NULL THEN e.mgrid END AS parent
    FROM src_employee e LEFT JOIN src_employee m ON e.mgrid = m.employeeid
), walk(start, cur, steps) AS (
    SELECT employeeid, employeeid, 0 FROM links
    UNION ALL
    SELECT w.start, l.parent, w.steps + 1
    FROM walk w JOIN links l ON w.cur = l.employeeid
    WHERE l.parent IS NOT NULL AND w.steps <= (SELECT COUNT(*) FROM links)
), tops AS (
    SELECT w.start, w.cur, w.steps FROM walk w JOIN links l ON w.cur = l.employeeid
    WHERE l.parent IS NULL
)
SELECT l.employeeid, CAST(t.steps AS INTEGER) AS depth, t.cur AS rootid
FROM links l LEFT JOIN tops t ON t.start = l.employeeid
