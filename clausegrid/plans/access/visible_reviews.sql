SELECT readers.user_id, review_id, ['own', 'project', 'direct'][readers.route] AS route,
    row_number() OVER (
        PARTITION BY readers.user_id ORDER BY readers.route, created_at DESC, review_id
    )::INT AS list_rank,
    CASE WHEN members.user_id IS NOT NULL THEN row_number() OVER (
        PARTITION BY readers.user_id, r.project_id ORDER BY readers.route, created_at DESC, review_id
    )::INT END AS project_rank
FROM readers
JOIN tabular_reviews r ON kind = 'review' AND review_id = resource_id
LEFT JOIN members ON members.project_id = r.project_id AND members.user_id = readers.user_id
