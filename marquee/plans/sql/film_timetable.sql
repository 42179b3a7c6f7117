WITH cur AS (SELECT edition_id, starts_on FROM editions ORDER BY year DESC LIMIT 1)
SELECT s.film_id, s.screening_id, CAST(s.starts_at AS DATE) AS day,
       CASE WHEN CAST(s.starts_at AS DATE) = (SELECT starts_on FROM cur) THEN 'HOY' ELSE ['LUN','MAR','MIÉ','JUE','VIE','SÁB','DOM'][isodow(s.starts_at)] END AS day_label,
       strftime(s.starts_at, '%d') || '/' || ['ENE','FEB','MAR','ABR','MAY','JUN','JUL','AGO','SEP','OCT','NOV','DIC'][month(s.starts_at)] AS date_label,
       strftime(s.starts_at, '%H:%M') AS time, r.venue_name, r.venue_address, r.room_name, s.has_qa,
       CASE WHEN s.seats_left IS NULL THEN NULL WHEN s.seats_left <= 0 THEN 'lleno'
            WHEN (CASE WHEN r.capacity = 0 THEN 0 ELSE s.seats_left / r.capacity END) >= 0.6 THEN 'alta'
            WHEN (CASE WHEN r.capacity = 0 THEN 0 ELSE s.seats_left / r.capacity END) >= 0.3 THEN 'media'
            ELSE 'baja' END AS availability,
       ['LUN','MAR','MIÉ','JUE','VIE','SÁB','DOM'][isodow(s.starts_at)] || ' ' || strftime(s.starts_at, '%d') || '/' || ['ENE','FEB','MAR','ABR','MAY','JUN','JUL','AGO','SEP','OCT','NOV','DIC'][month(s.starts_at)] || ' · ' || strftime(s.starts_at, '%H:%M') || ' · ' ||
         r.room_name || ' (' || r.venue_name || ') · Bs ' || format('{:,.2f}', CAST(s.base_price AS DOUBLE)) AS info
FROM screenings s JOIN films f ON f.film_id = s.film_id JOIN rooms r ON r.room_id = s.room_id
WHERE f.edition_id = (SELECT edition_id FROM cur) AND lower(f.status) IN ('seleccionada', 'premiada')
