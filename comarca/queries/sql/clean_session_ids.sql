SELECT row_id, session_id FROM clean_session_id
