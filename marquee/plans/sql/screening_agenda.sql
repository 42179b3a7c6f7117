SELECT s.screening_id, s.film_id, f.title, f.duration_min, s.starts_at,
       s.starts_at + to_minutes(CAST(f.duration_min AS BIGINT)) AS ends_at,
       s.starts_at + to_minutes(CAST(f.duration_min AS BIGINT) + 30) AS free_at,
       s.room_id, r.room_name, r.venue_name, r.venue_address, r.capacity, s.seats_left,
       r.capacity - s.seats_left AS attendance, s.base_price, s.has_qa
FROM screenings s JOIN films f ON f.film_id = s.film_id JOIN rooms r ON r.room_id = s.room_id
