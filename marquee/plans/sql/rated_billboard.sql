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
st AS (SELECT film_id, count(*) AS n, sum(stars) AS s FROM fr GROUP BY 1),
bb AS (SELECT f.film_id, f.title, f.poster FROM films f WHERE f.edition_id = (SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1) AND lower(f.status) IN ('seleccionada', 'premiada')),
x AS (SELECT bb.*, coalesce(st.n, 0) AS reviews,
             CASE WHEN st.n > 0 THEN CAST((((2 * 10 * (st.s)) + (st.n)) // (2 * (st.n))) / 10.0 AS DECIMAL(10,1)) END AS average
      FROM bb LEFT JOIN st USING (film_id))
SELECT film_id, title, poster, reviews, average,
       CASE WHEN average IS NOT NULL THEN
         repeat('★', CAST(round(average, 0) AS INTEGER)) || repeat('☆', 5 - CAST(round(average, 0) AS INTEGER)) END AS star_label
FROM x
