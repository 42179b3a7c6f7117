SELECT 'used_without_screening' AS issue, code_id AS id FROM access_codes WHERE used AND screening_id IS NULL
UNION ALL SELECT 'used_without_time', code_id FROM access_codes WHERE used AND used_at IS NULL
UNION ALL SELECT 'screening_without_use', code_id FROM access_codes WHERE NOT used AND screening_id IS NOT NULL
UNION ALL SELECT 'used_on_void_pass', c.code_id FROM access_codes c JOIN receipts r ON r.sale_id = c.sale_id
          WHERE c.used AND lower(r.pass_status) = 'anulado'
UNION ALL SELECT 'too_many_codes', r.sale_id FROM receipts r JOIN pass_types p ON p.pass_type_id = r.pass_type_id
          JOIN (SELECT sale_id, count(*) AS n FROM access_codes GROUP BY 1) c ON c.sale_id = r.sale_id
          WHERE c.n > p.accesses
