SELECT sale_id, total,
       CAST(round(total / 1.19, 2) AS DECIMAL(10,2)) AS subtotal,
       CAST(total - CAST(round(total / 1.19, 2) AS DECIMAL(10,2)) AS DECIMAL(10,2)) AS tax
FROM receipts
