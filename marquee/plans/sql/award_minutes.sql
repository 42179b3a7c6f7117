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
st AS (SELECT category_id, film_id, count(*) AS votes, sum(rating) AS s FROM acc GROUP BY 1, 2)
SELECT c.category_id, e.year AS edition, c.name AS category, f.title AS winner, f.country,
       CASE WHEN st.votes > 0 THEN CAST((((2 * 100 * (st.s)) + (st.votes)) // (2 * (st.votes))) / 100.0 AS DECIMAL(10,2)) END AS jury_average,
       coalesce(st.votes, 0) AS votes, c.awarded_on
FROM categories c JOIN editions e ON e.edition_id = c.edition_id JOIN films f ON f.film_id = c.winner_film_id
LEFT JOIN st ON st.category_id = c.category_id AND st.film_id = c.winner_film_id
WHERE c.winner_film_id IS NOT NULL
