WITH iv AS (SELECT s.screening_id, s.room_id, s.starts_at AS st,
                   s.starts_at + to_minutes(CAST(f.duration_min AS BIGINT) + 30) AS en
            FROM screenings s JOIN films f ON f.film_id = s.film_id)
SELECT a.room_id, a.screening_id AS screening_a, b.screening_id AS screening_b, a.st AS start_a, b.st AS start_b,
       CAST(date_diff('minute', greatest(a.st, b.st), least(a.en, b.en)) AS BIGINT) AS overlap_minutes
FROM iv a JOIN iv b ON a.room_id = b.room_id AND a.screening_id < b.screening_id
WHERE a.st < b.en AND b.st < a.en
