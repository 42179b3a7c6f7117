WITH a AS (SELECT attendee_id, lower(trim(email, ' ')) AS normalized_email FROM attendees),
     g AS (SELECT normalized_email, min(attendee_id) AS keeper_id, count(*) AS group_size FROM a GROUP BY 1 HAVING count(*) > 1)
SELECT a.attendee_id, a.normalized_email, g.keeper_id, g.group_size FROM a JOIN g USING (normalized_email)
