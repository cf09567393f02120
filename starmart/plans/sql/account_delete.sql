SELECT * FROM staff_account
WHERE email IS NULL OR email <> (SELECT email FROM staff_account WHERE email IS NOT NULL ORDER BY id LIMIT 1)
