SELECT tariff_id, name, discount_pct,
       name || ' (' || CAST(CAST(trunc(discount_pct) AS BIGINT) AS VARCHAR) || '% dto.)' AS label
FROM tariffs
