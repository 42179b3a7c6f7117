WITH accounts AS (
  SELECT a.* REPLACE (lower(trim(email, ' ')) AS email),
         (SELECT count(*) FROM receipts r WHERE r.attendee_id = a.attendee_id) AS bought,
         accreditation_kind IS NOT NULL AND accreditation_edition_id IS NOT NULL AS accredited
  FROM attendees a)
SELECT min(attendee_id) AS attendee_id, email,
       arg_min_null(first_name, attendee_id) AS first_name,
       arg_min_null(last_name, attendee_id) AS last_name,
       arg_min(phone, attendee_id) FILTER (phone IS NOT NULL) AS phone,
       arg_min(birth_date, attendee_id) FILTER (birth_date IS NOT NULL) AS birth_date,
       arg_min(username, attendee_id) FILTER (username IS NOT NULL) AS username,
       arg_min(accreditation_kind, attendee_id) FILTER (accredited) AS accreditation_kind,
       arg_min(accreditation_edition_id, attendee_id) FILTER (accredited) AS accreditation_edition_id,
       min(registered_at) AS registered_at,
       count(*) AS accounts,
       sum(bought)::BIGINT AS purchases
FROM accounts
GROUP BY email
