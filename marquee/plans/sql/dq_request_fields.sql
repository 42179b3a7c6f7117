WITH r AS (SELECT DISTINCT ON (request_id) * FROM box_office_requests)
SELECT 'ticket' AS kind, 'attendee_id' AS field, count(*) FILTER (WHERE kind = 'ticket' AND attendee_id IS NULL) AS missing FROM r
UNION ALL SELECT 'ticket', 'screening_id', count(*) FILTER (WHERE kind = 'ticket' AND screening_id IS NULL) FROM r
UNION ALL SELECT 'ticket', 'tariff_id', count(*) FILTER (WHERE kind = 'ticket' AND tariff_id IS NULL) FROM r
UNION ALL SELECT 'pass', 'attendee_id', count(*) FILTER (WHERE kind = 'pass' AND attendee_id IS NULL) FROM r
UNION ALL SELECT 'pass', 'pass_type_id', count(*) FILTER (WHERE kind = 'pass' AND pass_type_id IS NULL) FROM r
UNION ALL SELECT 'pass', 'tariff_id', count(*) FILTER (WHERE kind = 'pass' AND tariff_id IS NULL) FROM r
UNION ALL SELECT 'pass', 'payment_approved', count(*) FILTER (WHERE kind = 'pass' AND payment_approved IS NULL) FROM r
UNION ALL SELECT 'code', 'code', count(*) FILTER (WHERE kind = 'code' AND (code IS NULL OR trim(code) = '')) FROM r
UNION ALL SELECT 'code', 'screening_id', count(*) FILTER (WHERE kind = 'code' AND screening_id IS NULL) FROM r
