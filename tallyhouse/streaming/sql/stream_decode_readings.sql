SELECT * EXCLUDE (body, is_complete) FROM {{ decoded_messages }} WHERE is_complete
