SELECT *, filled_rows > 0 OR column_name IN ('sessionid', 'dni', 'cp', 'funnel_q') AS kept
FROM (
    SELECT unnest(['row_id', 'sessionid', 'dni', 'cp', 'funnel_q', 'phone_token', 'answered_at',
            'notes', 'spare']) AS column_name,
        unnest(range(1, 10))::INTEGER AS column_no,
        unnest([count(row_id), count(sessionid), count(dni), count(cp), count(funnel_q),
            count(phone_token), count(answered_at), count(notes), count(spare)]) AS filled_rows
    FROM contact_log)
