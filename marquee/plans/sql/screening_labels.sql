SELECT s.screening_id,
       CASE WHEN f.duration_min >= 60 THEN CAST(f.duration_min // 60 AS VARCHAR) || 'h ' || lpad(CAST(f.duration_min % 60 AS VARCHAR), 2, '0') || 'm'
            ELSE CAST(f.duration_min AS VARCHAR) || 'm' END AS duration_label,
       strftime(s.starts_at, '%d/%m/%Y %H:%M') AS starts_label,
       'Bs ' || format('{:,.2f}', CAST(s.base_price AS DOUBLE)) AS price_label,
       CASE WHEN s.seats_left IS NULL THEN NULL WHEN s.seats_left <= 0 THEN 'lleno'
            WHEN (CASE WHEN r.capacity = 0 THEN 0 ELSE s.seats_left / r.capacity END) >= 0.6 THEN 'alta'
            WHEN (CASE WHEN r.capacity = 0 THEN 0 ELSE s.seats_left / r.capacity END) >= 0.3 THEN 'media'
            ELSE 'baja' END AS availability
FROM screenings s JOIN films f ON f.film_id = s.film_id JOIN rooms r ON r.room_id = s.room_id
