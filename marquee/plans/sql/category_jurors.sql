SELECT DISTINCT c.category_id, u.j AS juror_id
FROM categories c, unnest(c.juror_ids) AS u(j)
WHERE c.edition_id = (SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1) AND u.j IS NOT NULL
