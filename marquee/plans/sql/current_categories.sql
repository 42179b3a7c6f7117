SELECT c.category_id, c.name, c.description, e.year AS edition
FROM categories c JOIN editions e ON e.edition_id = c.edition_id
WHERE c.edition_id = (SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1)
