SELECT id, first_name,
       CASE WHEN email = (SELECT email FROM staff_account WHERE email IS NOT NULL ORDER BY id LIMIT 1)
            THEN 'Updated' ELSE last_name END AS last_name,
       email, password
FROM staff_account
