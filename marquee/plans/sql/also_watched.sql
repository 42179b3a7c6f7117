WITH seen AS (SELECT DISTINCT attendee_id, film_id FROM receipts JOIN screenings USING (screening_id)),
pairs AS (
  SELECT a.film_id, b.film_id AS other_film_id, count(*) AS shared
  FROM seen a JOIN seen b ON a.attendee_id = b.attendee_id AND a.film_id <> b.film_id GROUP BY ALL)
SELECT film_id, other_film_id, shared,
       row_number() OVER (PARTITION BY film_id ORDER BY shared DESC, other_film_id)::INT AS rank
FROM pairs QUALIFY rank <= 5
