SELECT user_id, username, age, create_date
FROM user_accounts
