SELECT DISTINCT month, year(day)::INTEGER AS year, month(day)::INTEGER AS month_number,
       ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio',
        'julio', 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre'][month(day)] AS month_name
FROM calendar
