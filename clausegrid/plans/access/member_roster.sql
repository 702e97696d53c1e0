SELECT kind, resource_id, 0 AS seat, email, user_id, display_name
FROM share_lists LEFT JOIN user_profiles USING (user_id)
UNION ALL
SELECT kind, resource_id, seat::INT, address, user_id, display_name
FROM (
    SELECT kind, resource_id, seat, lower(coalesce(entry, '')) AS address
    FROM share_lists, unnest(shared_with) WITH ORDINALITY t(entry, seat)
)
LEFT JOIN user_profiles ON lower(email) = address AND email <> ''
QUALIFY row_number() OVER (PARTITION BY kind, resource_id, seat ORDER BY user_id) = 1
