SELECT DISTINCT c.category_id, f.film_id, f.title, f.country
FROM films f, unnest(f.category_ids) AS u(cid)
JOIN categories c ON c.category_id = u.cid
WHERE c.edition_id = (SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1)
