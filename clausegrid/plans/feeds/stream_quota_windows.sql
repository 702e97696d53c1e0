WITH quotas(quota, allowed, minutes, actions) AS (
    VALUES
        ('general', 300, 15, NULL),
        ('chat', 30, 15, ['send_message', 'generate_review']),
        ('chat_create', 60, 15, ['create_chat', 'generate_title']),
        ('upload', 50, 60, ['upload_document', 'upload_version'])
)
SELECT client_ip, quota, to_timestamp(floor(epoch(ts) / (minutes * 60)) * minutes * 60) AS window_start,
    count(DISTINCT request_id) AS requests, count(DISTINCT request_id) > max(allowed) AS over_limit
FROM request_log JOIN quotas ON actions IS NULL OR list_contains(actions, action)
WHERE client_ip IS NOT NULL
GROUP BY ALL
