SELECT dni, count(*) AS log_rows FROM contact_log WHERE dni IS NOT NULL GROUP BY dni
QUALIFY log_rows >= 0.0015::DOUBLE * sum(log_rows) OVER ()
