-- The contact log together with the delivered records.
SELECT dni, cp, funnel_q FROM contact_log
UNION ALL
SELECT dni, cp, funnel_q FROM ingest_contact_files
