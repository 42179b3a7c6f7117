SELECT s.screening_id, f.title, r.room_name, s.starts_at, r.capacity, r.capacity - s.seats_left AS attendance,
       CASE WHEN r.capacity <> 0 AND s.seats_left IS NOT NULL THEN
         CAST(CAST(sign((r.capacity - s.seats_left) * r.capacity) * ((2000 * abs(r.capacity - s.seats_left) + abs(r.capacity)) // (2 * abs(r.capacity))) / 10.0 AS DECIMAL(20,1)) AS VARCHAR) || ' %' END AS occupancy
FROM screenings s JOIN films f ON f.film_id = s.film_id JOIN rooms r ON r.room_id = s.room_id
