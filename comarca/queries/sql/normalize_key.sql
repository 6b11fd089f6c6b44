SELECT row_id, cp, trim(cp, {space}) AS join_key FROM contact_log
