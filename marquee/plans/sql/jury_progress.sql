WITH jr AS (SELECT DISTINCT request_id, request_ts, category_id, film_id, rater_id, rating, comment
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
cur AS (SELECT category_id, juror_ids FROM categories
        WHERE edition_id = (SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1)),
comp AS (SELECT DISTINCT c.category_id, f.film_id, f.title
         FROM films f, unnest(f.category_ids) AS u(cid) JOIN cur c ON c.category_id = u.cid),
nj AS (SELECT category_id, count(DISTINCT j) AS jurors
       FROM (SELECT category_id, unnest(juror_ids) AS j FROM cur) WHERE j IS NOT NULL GROUP BY 1),
sc AS (SELECT category_id, film_id, count(DISTINCT rater_id) AS scored FROM acc GROUP BY 1, 2)
SELECT comp.category_id, comp.film_id, comp.title, CAST(coalesce(nj.jurors, 0) AS INTEGER) AS jurors,
       coalesce(sc.scored, 0) AS scored, coalesce(nj.jurors, 0) - coalesce(sc.scored, 0) AS missing
FROM comp LEFT JOIN nj USING (category_id) LEFT JOIN sc USING (category_id, film_id)
