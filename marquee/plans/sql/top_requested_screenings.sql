WITH r AS (SELECT DISTINCT request_id, screening_id FROM box_office_requests
           WHERE kind IN ('ticket', 'code') AND screening_id IS NOT NULL),
     g AS (SELECT screening_id, count(*) AS requests FROM r GROUP BY 1)
SELECT screening_id, requests, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY requests DESC, screening_id) AS rank FROM g) WHERE rank <= 20
