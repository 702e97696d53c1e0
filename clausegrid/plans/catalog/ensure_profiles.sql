SELECT user_id, tier IS NULL AS is_new, coalesce(tier, 'Free') AS tier, first_request_at,
    coalesce(credits_reset_date, first_request_at + INTERVAL 720 HOURS) AS credits_reset_date
FROM (
    SELECT user_id, min(ts) AS first_request_at
    FROM (SELECT user_id, ts FROM request_log UNION ALL SELECT user_id, ts FROM change_log)
    GROUP BY user_id
)
LEFT JOIN user_profiles USING (user_id)
