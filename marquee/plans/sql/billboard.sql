SELECT f.film_id, f.title, f.production_year, f.duration_min, f.country, f.synopsis, f.rating,
       f.format, f.status, f.poster, e.year AS edition,
       (SELECT string_agg(g, ', ' ORDER BY strip_accents(lower(g)), g)
        FROM (SELECT DISTINCT unnest(f.genres) AS g)) AS genres
FROM films f JOIN editions e ON e.edition_id = f.edition_id
WHERE f.edition_id = (SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1) AND lower(f.status) IN ('seleccionada', 'premiada')
