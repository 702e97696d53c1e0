SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY last_at DESC, chat_id)::INT AS list_rank,
    chat_id, user_id, title, last_at
FROM chats SEMI JOIN tabular_reviews USING (review_id)
