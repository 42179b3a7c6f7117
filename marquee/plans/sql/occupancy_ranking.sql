WITH att AS (
  SELECT screening_id, count(*) AS n FROM (
    SELECT screening_id FROM receipts WHERE screening_id IS NOT NULL
    UNION ALL SELECT screening_id FROM access_codes WHERE used AND screening_id IS NOT NULL) GROUP BY 1),
f AS (SELECT film_id, title FROM films WHERE edition_id = (SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1)),
g AS (SELECT f.film_id, f.title, count(*) AS screenings, sum(coalesce(att.n, 0)) AS attendance,
             sum(r.capacity) AS capacity_total
      FROM f JOIN screenings s ON s.film_id = f.film_id JOIN rooms r ON r.room_id = s.room_id
      LEFT JOIN att ON att.screening_id = s.screening_id GROUP BY 1, 2)
SELECT film_id, title, screenings, CAST(attendance AS BIGINT) AS attendance,
       CAST(capacity_total AS BIGINT) AS capacity_total,
       CASE WHEN capacity_total <> 0 THEN CAST(((2000 * attendance + capacity_total) // (2 * capacity_total)) / 10.0 AS DECIMAL(10,1)) END AS occupancy_pct
FROM g
