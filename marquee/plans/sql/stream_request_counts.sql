SELECT kind, CAST(request_ts AS DATE) AS day, count(*) AS requests
FROM (SELECT DISTINCT request_id, kind, request_ts FROM box_office_requests) GROUP BY 1, 2
