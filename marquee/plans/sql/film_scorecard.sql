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
       FROM lastrow), jr AS (SELECT DISTINCT request_id, request_ts, category_id, film_id, rater_id, rating, comment
            FROM rating_requests WHERE source = 'jury'),
fc AS (SELECT DISTINCT film_id, unnest(category_ids) AS category_id FROM films),
chk AS (SELECT jr.*,
          CASE WHEN jr.rating IS NULL OR jr.rating NOT BETWEEN 1 AND 10 THEN 'score_out_of_range'
               WHEN c.category_id IS NULL THEN 'category_not_found'
               WHEN fc.film_id IS NULL THEN 'film_not_competing'
               WHEN NOT coalesce(list_contains(c.juror_ids, jr.rater_id), false) THEN 'not_a_juror' END AS static
        FROM jr LEFT JOIN categories c ON c.category_id = jr.category_id
                LEFT JOIN fc ON fc.film_id = jr.film_id AND fc.category_id = jr.category_id),
firsts AS (SELECT category_id, film_id, rater_id, min(request_id) AS first_id FROM chk
           WHERE static IS NULL GROUP BY 1, 2, 3),
dec AS (SELECT chk.*, coalesce(static, CASE WHEN chk.request_id > f.first_id THEN 'already_scored' END) AS reason
        FROM chk LEFT JOIN firsts f USING (category_id, film_id, rater_id)),
acc AS (SELECT * FROM dec WHERE reason IS NULL),
att AS (SELECT screening_id, count(*) AS n FROM (
    SELECT screening_id FROM receipts WHERE screening_id IS NOT NULL
    UNION ALL SELECT screening_id FROM access_codes WHERE used AND screening_id IS NOT NULL) GROUP BY 1),
cf AS (SELECT film_id, title FROM films WHERE edition_id = (SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1)),
occ AS (SELECT s.film_id, count(*) AS screenings, sum(coalesce(att.n, 0)) AS attendance, sum(r.capacity) AS cap
        FROM screenings s JOIN rooms r ON r.room_id = s.room_id LEFT JOIN att ON att.screening_id = s.screening_id
        GROUP BY 1),
rv AS (SELECT film_id, count(*) AS n, sum(stars) AS s FROM fr GROUP BY 1),
jv AS (SELECT film_id, count(*) AS n, sum(rating) AS s FROM acc GROUP BY 1),
aw AS (SELECT winner_film_id AS film_id, count(*) AS n FROM categories WHERE winner_film_id IS NOT NULL GROUP BY 1)
SELECT cf.film_id, cf.title, coalesce(occ.screenings, 0) AS screenings,
       CAST(coalesce(occ.attendance, 0) AS BIGINT) AS attendance,
       CASE WHEN occ.cap > 0 THEN CAST((((2 * 10 * (occ.attendance * 100)) + (occ.cap)) // (2 * (occ.cap))) / 10.0 AS DECIMAL(10,1)) END AS occupancy_pct,
       coalesce(rv.n, 0) AS reviews, CASE WHEN rv.n > 0 THEN CAST((((2 * 10 * (rv.s)) + (rv.n)) // (2 * (rv.n))) / 10.0 AS DECIMAL(10,1)) END AS avg_stars,
       coalesce(jv.n, 0) AS jury_votes, CASE WHEN jv.n > 0 THEN CAST((((2 * 100 * (jv.s)) + (jv.n)) // (2 * (jv.n))) / 100.0 AS DECIMAL(10,2)) END AS jury_average,
       coalesce(aw.n, 0) AS awards
FROM cf LEFT JOIN occ USING (film_id) LEFT JOIN rv USING (film_id) LEFT JOIN jv USING (film_id)
LEFT JOIN aw USING (film_id)
