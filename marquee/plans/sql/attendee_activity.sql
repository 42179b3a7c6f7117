WITH pub AS (SELECT DISTINCT request_id, request_ts, film_id, rater_id, rating, comment
             FROM rating_requests WHERE source = 'public'),
ok AS (SELECT p.* FROM pub p
       WHERE p.rating BETWEEN 1 AND 5
         AND p.rater_id IN (SELECT attendee_id FROM attendees)
         AND p.film_id IN (SELECT film_id FROM films)),
lastrow AS (SELECT min(request_id) AS review_id, rater_id AS attendee_id, film_id,
              arg_max({'stars': rating, 'comment': nullif(trim(comment, ' '), ''), 'at': request_ts},
                      request_id) AS l
       FROM ok GROUP BY rater_id, film_id),
fr AS (SELECT review_id, attendee_id, film_id, l.stars AS stars, l.comment AS comment, l.at AS reviewed_at
       FROM lastrow),
b AS (SELECT attendee_id, count(*) FILTER (WHERE sale_type = 'Entrada') AS tickets,
             count(*) FILTER (WHERE sale_type = 'Abono') AS passes, sum(price_paid) AS spent,
             max(sold_at) AS last_purchase_at FROM receipts GROUP BY 1),
c AS (SELECT r.attendee_id, count(*) AS n FROM access_codes ac JOIN receipts r ON r.sale_id = ac.sale_id
      WHERE ac.used GROUP BY 1),
v AS (SELECT attendee_id, count(*) AS n FROM fr GROUP BY 1)
SELECT a.attendee_id, coalesce(b.tickets, 0) AS tickets, coalesce(b.passes, 0) AS passes,
       CAST(coalesce(b.spent, 0) AS DECIMAL(20,2)) AS spent, coalesce(c.n, 0) AS codes_redeemed,
       coalesce(v.n, 0) AS reviews, b.last_purchase_at
FROM attendees a LEFT JOIN b USING (attendee_id) LEFT JOIN c USING (attendee_id) LEFT JOIN v USING (attendee_id)
