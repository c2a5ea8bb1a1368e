SELECT * FROM downloads WHERE loaded_at IS NOT NULL
