SELECT row_id, if(regexp_full_match(total, '\.+'), NULL, total) AS total FROM income_rows
