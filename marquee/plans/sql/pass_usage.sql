WITH c AS (SELECT sale_id, count(*) AS issued, count(*) FILTER (WHERE used) AS used_n,
                  min(CASE WHEN used THEN used_at END) AS first_use,
                  max(CASE WHEN used THEN used_at END) AS last_use
           FROM access_codes GROUP BY 1)
SELECT r.sale_id, r.attendee_id, r.pass_type_id, p.name AS pass_type, r.pass_status, r.sold_at, p.accesses,
       coalesce(c.issued, 0) AS codes_issued, coalesce(c.used_n, 0) AS codes_used,
       coalesce(c.issued, 0) - coalesce(c.used_n, 0) AS codes_left, c.first_use, c.last_use
FROM receipts r LEFT JOIN pass_types p ON p.pass_type_id = r.pass_type_id
LEFT JOIN c ON c.sale_id = r.sale_id
WHERE r.pass_type_id IS NOT NULL
