SELECT cp, total_dnis,
    adosado AS Adosado, alarma AS Alarma, alquiler AS Alquiler, chalet AS Chalet,
    estudio AS Estudio, habitual AS Habitual, ninguna AS Ninguna, perro AS Perro, piso AS Piso,
    propiedad AS Propiedad, rejas AS Rejas, vacacional AS Vacacional
FROM contact_profile
