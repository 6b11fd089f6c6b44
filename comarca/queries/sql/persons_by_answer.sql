-- Distinct persons per postal code, in total and for each usual answer.
SELECT cp, total_dnis, if(answered, COLUMNS(* EXCLUDE (cp, total_dnis, answered)), NULL)
FROM (
    SELECT cp, count(DISTINCT dni) AS total_dnis, count(funnel_q) > 0 AS answered,
        count(DISTINCT dni) FILTER (funnel_q = 'Adosado') AS adosado,
        count(DISTINCT dni) FILTER (funnel_q = 'Alarma') AS alarma,
        count(DISTINCT dni) FILTER (funnel_q = 'Alquiler') AS alquiler,
        count(DISTINCT dni) FILTER (funnel_q = 'Chalet') AS chalet,
        count(DISTINCT dni) FILTER (funnel_q = 'Estudio') AS estudio,
        count(DISTINCT dni) FILTER (funnel_q = 'Habitual') AS habitual,
        count(DISTINCT dni) FILTER (funnel_q = 'Ninguna') AS ninguna,
        count(DISTINCT dni) FILTER (funnel_q = 'Perro') AS perro,
        count(DISTINCT dni) FILTER (funnel_q = 'Piso') AS piso,
        count(DISTINCT dni) FILTER (funnel_q = 'Propiedad') AS propiedad,
        count(DISTINCT dni) FILTER (funnel_q = 'Rejas') AS rejas,
        count(DISTINCT dni) FILTER (funnel_q = 'Vacacional') AS vacacional
    FROM input WHERE cp IS NOT NULL GROUP BY cp)
