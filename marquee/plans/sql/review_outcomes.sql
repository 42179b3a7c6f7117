WITH pub AS (SELECT DISTINCT request_id, film_id, rater_id, rating FROM rating_requests WHERE source = 'public'),
d AS (SELECT p.*, f.title,
        CASE WHEN p.rating IS NULL OR p.rating NOT BETWEEN 1 AND 5 THEN 'stars_out_of_range'
             WHEN a.attendee_id IS NULL THEN 'attendee_not_found'
             WHEN f.film_id IS NULL THEN 'film_not_found' END AS reason
      FROM pub p LEFT JOIN (SELECT DISTINCT attendee_id FROM attendees) a ON a.attendee_id = p.rater_id
                 LEFT JOIN films f ON f.film_id = p.film_id),
firsts AS (SELECT rater_id, film_id, min(request_id) AS first_id FROM d WHERE reason IS NULL GROUP BY 1, 2),
x AS (SELECT d.*, CASE WHEN reason IS NULL THEN CASE WHEN d.request_id = fi.first_id THEN 'insert' ELSE 'update' END END AS action
      FROM d LEFT JOIN firsts fi USING (rater_id, film_id))
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, action,
       CASE WHEN action = 'insert' THEN 'Gracias por tu resena de "' || title || '": ' || CAST(rating AS VARCHAR) || ' de 5 estrellas'
            WHEN action = 'update' THEN 'Actualizaste tu resena de "' || title || '": ' || CAST(rating AS VARCHAR) || ' de 5 estrellas' END AS message
FROM x
