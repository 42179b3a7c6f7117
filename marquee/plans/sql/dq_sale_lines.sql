WITH named AS (
  SELECT sale_id, sale_type, lower(rtrim(sale_type)) AS kind, pass_type_id IS NOT NULL AS passed,
         (screening_id IS NOT NULL)::INT + (pass_type_id IS NOT NULL)::INT
           + coalesce(line_code LIKE 'EVT-%', FALSE)::INT AS n
  FROM receipts)
SELECT sale_id, sale_type,
       CASE WHEN n = 0 THEN 'names_nothing' WHEN n > 1 THEN 'names_several' ELSE 'names_wrong_kind' END AS issue
FROM named
WHERE n <> 1 OR (kind = 'entrada' AND passed) OR (kind = 'abono' AND NOT passed)
