SELECT kind, resource_id, user_id, ['owner', 'project', 'direct'][route] AS route
FROM readers
