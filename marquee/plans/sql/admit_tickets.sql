WITH r AS (SELECT DISTINCT request_id, attendee_id, screening_id, tariff_id FROM box_office_requests WHERE kind = 'ticket'),
s AS (SELECT s.screening_id, s.base_price, coalesce(CAST(s.seats_left AS BIGINT), r.capacity) AS seats
      FROM screenings s LEFT JOIN rooms r ON r.room_id = s.room_id),
x AS (SELECT r.request_id, a.attendee_id IS NOT NULL AS a_ok, s.screening_id IS NOT NULL AS s_ok,
             t.tariff_id IS NOT NULL AS t_ok, s.seats, r.screening_id,
             CAST(round(s.base_price * (1 - t.discount_pct / 100), 2) AS DECIMAL(10,2)) AS price
      FROM r LEFT JOIN (SELECT DISTINCT attendee_id FROM attendees) a ON a.attendee_id = r.attendee_id
             LEFT JOIN s ON s.screening_id = r.screening_id
             LEFT JOIN tariffs t ON t.tariff_id = r.tariff_id),
v AS (SELECT *, sum(CASE WHEN a_ok AND s_ok AND t_ok THEN 1 ELSE 0 END)
                  OVER (PARTITION BY screening_id ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM x),
d AS (SELECT request_id, price,
             CASE WHEN NOT a_ok THEN 'attendee_not_found'
                  WHEN NOT s_ok THEN 'screening_not_found'
                  WHEN seats IS NOT NULL AND seats - least(coalesce(before, 0), greatest(seats, 0)) <= 0 THEN 'sold_out'
                  WHEN NOT t_ok THEN 'tariff_not_found' END AS reason
      FROM v)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN price END AS price_paid
FROM d
