-- The terms that the statements in the folders beside this file share. Unused ones cost nothing.
WITH
-- All white space characters, for trimming.
white_space AS (
    SELECT string_agg(chr(code::INT), '') AS characters
    FROM unnest(range(9, 14) || [32, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288, 65279]) t(code)
),
-- Each unbroken request once.
requests AS (
    SELECT DISTINCT request_id, ts, user_id, action, target_id, try_cast(body AS JSON) AS body
    FROM request_log
    WHERE request_log.body IS NULL OR json_type(try_cast(request_log.body AS JSON)) = 'OBJECT'
),
-- The string fields of each request body.
body_strings AS (
    SELECT request_id, field.key AS field, field.value ->> '$' AS text
    FROM requests, json_each(body) AS field
    WHERE field.type = 'VARCHAR'
),
directory_searches AS (
    SELECT request_id, user_id,
        lower(trim(coalesce(max(text) FILTER (field = 'query'), ''), characters)) AS wanted,
        max(text) FILTER (field = 'file_type') AS wanted_type
    FROM requests LEFT JOIN body_strings USING (request_id), white_space
    WHERE action = 'search_directory'
    GROUP BY request_id, user_id, characters
),
members AS (
    SELECT project_id, user_id FROM projects
    UNION
    SELECT project_id, u.user_id
    FROM (SELECT project_id, lower(unnest(shared_with)) AS entry FROM projects)
    JOIN user_profiles u ON lower(email) = entry AND email <> ''
),
chats AS (
    SELECT chat_id, user_id, project_id, review_id, chat_title AS title, created_at,
        max(created_at) OVER (PARTITION BY chat_id) AS last_at
    FROM chat_messages
    QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY created_at, message_id) = 1
),
resources AS (
    SELECT 'document' AS kind, document_id AS resource_id, user_id, project_id FROM matter_documents
    UNION ALL SELECT 'chat', chat_id, user_id, project_id FROM chats WHERE review_id IS NULL
    UNION ALL SELECT 'review', review_id, user_id, project_id FROM tabular_reviews
),
-- Routes: 1 as owner, 2 through the project, 3 by a direct share.
readers AS (
    SELECT kind, resource_id, user_id, min(route) AS route
    FROM (
        SELECT kind, resource_id, user_id, 1 AS route FROM resources
        UNION ALL
        SELECT kind, resource_id, members.user_id, 2 FROM resources JOIN members USING (project_id)
        UNION ALL
        SELECT 'review', review_id, u.user_id, 3
        FROM (SELECT review_id, lower(unnest(shared_with)) AS entry FROM tabular_reviews)
        JOIN user_profiles u ON lower(email) = entry AND email <> ''
    )
    GROUP BY ALL
),
share_lists AS (
    SELECT 'project' AS kind, project_id AS resource_id, user_id, shared_with FROM projects
    UNION ALL SELECT 'review', review_id, user_id, shared_with FROM tabular_reviews
),
-- Each template with each user who can use it.
usable_workflows AS (
    SELECT u.user_id, w.* EXCLUDE (user_id),
        list_filter(shares, lambda s: s.shared_with_email = lower(trim(email, characters)))[1] AS own_share,
        CASE WHEN is_system THEN 'builtin' WHEN w.user_id = u.user_id THEN 'own'
             WHEN own_share IS NOT NULL THEN 'shared' END AS origin,
        origin = 'own' OR origin = 'shared' AND coalesce(own_share['allow_edit'], false) AS allow_edit,
        NOT (is_system AND coalesce(list_contains(hidden_workflow_ids, workflow_id), false)) AS listed
    FROM user_profiles u, workflows w, white_space
    WHERE origin IS NOT NULL
),
current_versions AS (
    SELECT v.*
    FROM matter_documents d
    JOIN document_versions v ON v.document_id = d.document_id AND v.version_id = d.current_version_id
),
-- Every step of the walk up from each folder.
folder_walks AS (
    WITH RECURSIVE steps AS (
        SELECT folder_id, project_id, [folder_id] AS trail, name AS path, parent_folder_id AS next_id
        FROM project_subfolders
        UNION ALL
        SELECT s.folder_id, s.project_id, trail || [f.folder_id], f.name || ' / ' || path, f.parent_folder_id
        FROM steps s
        JOIN project_subfolders f ON f.folder_id = next_id AND f.project_id = s.project_id
        WHERE NOT list_contains(trail, f.folder_id)
    )
    FROM steps
),
review_columns AS (
    SELECT review_id, entry.index AS column_index, entry.name AS name, entry.format AS format
    FROM tabular_reviews, unnest(columns_config) WITH ORDINALITY t(entry, place)
    WHERE entry.index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id, entry.index ORDER BY place) = 1
),
answers AS (
    SELECT *,
        status = 'done' AND coalesce(content, '') <> '' AS finished,
        CASE WHEN coalesce(content, '') = '' THEN 'none'
             WHEN coalesce(json_type(parsed), 'NULL') = 'NULL' THEN 'raw' ELSE 'json' END AS form,
        CASE form WHEN 'raw' THEN content WHEN 'json' THEN trim(CASE
            WHEN json_type(parsed, '$.summary') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN parsed ->> '$.summary'
            WHEN json_type(parsed, '$.value') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN parsed ->> '$.value'
            ELSE '' END, characters) END AS summary,
        CASE WHEN form = 'raw' THEN 'grey'
             WHEN (parsed ->> '$.flag') IN ('green', 'grey', 'yellow', 'red') THEN parsed ->> '$.flag' END AS flag
    FROM (SELECT *, try_cast(content AS JSON) AS parsed FROM tabular_cells), white_space
),
live_cells AS (
    FROM answers
    QUALIFY row_number() OVER (
        PARTITION BY review_id, document_id, column_index ORDER BY created_at DESC, cell_id DESC
    ) = 1
),
-- The events of assistant messages, with those of their fields that are strings.
message_events AS (
    SELECT chat_id, message_id, event.key::INT AS event_no, event.value ->> '$.type' AS type,
        if(json_type(event.value, '$.text') = 'VARCHAR', event.value ->> '$.text', NULL) AS text,
        if(json_type(event.value, '$.document_id') = 'VARCHAR', event.value ->> '$.document_id', NULL) AS document_id
    FROM chat_messages,
        json_each(if(json_type(try_cast(content AS JSON)) = 'ARRAY', try_cast(content AS JSON), NULL)) AS event
    WHERE role = 'assistant'
)
