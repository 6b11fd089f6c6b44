SELECT file_id, record_no, if(overlong, 'overlong', 'ok') AS status,
    if(overlong, NULL, cells[list_position(header, 'sessionID')]) AS sessionid,
    if(overlong, NULL, cells[list_position(header, 'DNI')]) AS dni,
    if(overlong, NULL, cells[list_position(header, 'CP')]) AS cp,
    if(overlong, NULL, cells[list_position(header, 'funnel_Q')]) AS funnel_q,
    if(overlong, NULL, cells[list_position(header, 'notes')]) AS notes
FROM delivered_records
WHERE source = 'contact' AND record_no > 0
