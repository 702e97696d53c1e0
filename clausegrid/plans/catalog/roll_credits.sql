SELECT user_id,
    credits_reset_date < TIMESTAMPTZ '2026-01-08 00:00:00+00' AS was_reset,
    if(was_reset, 0, message_credits_used) AS credits_used,
    if(was_reset, TIMESTAMPTZ '2026-02-07 00:00:00+00', credits_reset_date) AS reset_date,
    greatest(999999 - credits_used::BIGINT, 0) AS credits_remaining
FROM user_profiles
