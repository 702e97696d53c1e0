WITH lists AS (
    SELECT kind, resource_id, characters, lower(trim(email, characters)) AS own_email,
        list_transform(shared_with, lambda entry: lower(trim(entry, characters))) AS entries
    FROM share_lists LEFT JOIN user_profiles USING (user_id), white_space
),
kept AS (
    SELECT *, list_filter(entries, lambda entry, n: entry <> '' AND list_position(entries, entry) = n) AS emails,
        replace('[^@_]+@[^@_]+\.[^@_]+', '_', characters) AS shape
    FROM lists
)
SELECT kind, resource_id,
    if(list_contains(emails, own_email), NULL, emails) AS cleaned,
    (len(entries) - len(emails))::INT AS dropped,
    len(list_filter(emails, lambda entry: NOT regexp_full_match(entry, shape)))::INT AS malformed,
    coalesce(list_contains(emails, own_email), false) AS self_share
FROM kept
