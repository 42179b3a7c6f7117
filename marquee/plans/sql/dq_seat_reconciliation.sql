WITH t AS (SELECT screening_id, count(*) AS n FROM receipts WHERE screening_id IS NOT NULL GROUP BY 1),
     c AS (SELECT screening_id, count(*) AS n FROM access_codes WHERE used AND screening_id IS NOT NULL GROUP BY 1),
     x AS (SELECT s.screening_id, r.capacity, coalesce(t.n, 0) AS tickets, coalesce(c.n, 0) AS redeemed,
                  r.capacity - coalesce(t.n, 0) - coalesce(c.n, 0) AS expected, s.seats_left
           FROM screenings s JOIN rooms r ON r.room_id = s.room_id
           LEFT JOIN t ON t.screening_id = s.screening_id LEFT JOIN c ON c.screening_id = s.screening_id)
SELECT * FROM x WHERE seats_left IS NULL OR seats_left <> expected
