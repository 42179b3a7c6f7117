WITH att AS (
  SELECT screening_id, count(*) AS n FROM (
    SELECT screening_id FROM receipts WHERE screening_id IS NOT NULL
    UNION ALL SELECT screening_id FROM access_codes WHERE used AND screening_id IS NOT NULL) GROUP BY 1),
g AS (SELECT r.venue_id, CAST(s.starts_at AS DATE) AS day, count(*) AS screenings,
             sum(r.capacity) AS seats_offered, sum(coalesce(att.n, 0)) AS seats_taken
      FROM screenings s JOIN rooms r ON r.room_id = s.room_id
      LEFT JOIN att ON att.screening_id = s.screening_id GROUP BY 1, 2)
SELECT venue_id, day, screenings, CAST(seats_offered AS BIGINT) AS seats_offered,
       CAST(seats_taken AS BIGINT) AS seats_taken,
       CASE WHEN seats_offered <> 0 THEN CAST(((2000 * seats_taken + seats_offered) // (2 * seats_offered)) / 10.0 AS DECIMAL(10,1)) END AS occupancy_pct
FROM g
