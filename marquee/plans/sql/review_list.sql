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
       FROM lastrow)
SELECT fr.review_id, fr.film_id, fr.attendee_id, a.first_name || ' ' || a.last_name AS reviewer,
       fr.stars, fr.comment, fr.reviewed_at
FROM fr JOIN attendees a ON a.attendee_id = fr.attendee_id
