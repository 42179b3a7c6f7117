WITH items AS (
  SELECT 'Entrada' AS kind, screening_id AS item_id, base_price
  FROM screenings JOIN films USING (film_id)
  WHERE edition_id = (SELECT arg_max(edition_id, year) FROM editions)
  UNION ALL SELECT 'Abono', pass_type_id, base_price FROM pass_types)
SELECT kind, item_id, tariff_id, name AS tariff,
       round(base_price * (100 - discount_pct) / 100, 2)::DECIMAL(10,2) AS price
FROM items CROSS JOIN tariffs
