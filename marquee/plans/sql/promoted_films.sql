SELECT f.film_id, f.title, 'banner_' || f.poster AS banner
FROM films f WHERE f.edition_id = (SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1) AND lower(f.status) IN ('seleccionada', 'premiada')
  AND regexp_full_match(f.poster, 'gala_([1-9]|1[0-9]|2[0-4])\.jpg')
