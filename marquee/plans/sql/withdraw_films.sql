WITH f AS (SELECT DISTINCT film_id FROM films WHERE lower(status) NOT IN ('seleccionada', 'premiada')),
s AS (SELECT DISTINCT ON (screening_id) screening_id, film_id FROM screenings JOIN f USING (film_id))
SELECT 'screenings' AS table_name, screening_id AS row_id, film_id, 'cancelled' AS action, CAST(NULL AS DECIMAL(10,2)) AS refund FROM s
UNION ALL SELECT 'receipts', sale_id, film_id, 'refunded',
       CAST(CASE WHEN lower(payment_status) = 'aprobado' THEN coalesce(payment_amount, 0) ELSE 0 END AS DECIMAL(10,2)) FROM receipts JOIN s USING (screening_id)
UNION ALL SELECT 'access_codes', code_id, film_id, 'released', NULL FROM access_codes JOIN s USING (screening_id)
