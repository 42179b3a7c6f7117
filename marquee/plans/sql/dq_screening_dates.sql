SELECT s.screening_id, s.starts_at, e.starts_on, e.ends_on
FROM screenings s JOIN films f ON f.film_id = s.film_id JOIN editions e ON e.edition_id = f.edition_id
WHERE CAST(s.starts_at AS DATE) < e.starts_on OR CAST(s.starts_at AS DATE) > e.ends_on
