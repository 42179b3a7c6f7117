SELECT a.attendee_id, a.first_name || ' ' || a.last_name AS full_name, a.email,
       CASE WHEN a.accreditation_edition_id = (SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1) AND a.accreditation_kind IS NOT NULL
            THEN a.accreditation_kind ELSE 'Público General' END AS accreditation
FROM attendees a
