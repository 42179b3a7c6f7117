SELECT edition_id, year AS edition, name,
       (SELECT count(*) FROM films f WHERE f.edition_id = e.edition_id) AS films_entered,
       (SELECT sum(amount) FROM sponsorships s
        WHERE s.edition_id = e.edition_id AND lower(kind) = 'economica')::DECIMAL(20,2) AS cash_sponsorship
FROM editions e
