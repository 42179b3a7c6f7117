SELECT sale_id, 'parts_do_not_add' AS issue FROM receipts
WHERE invoice_number IS NOT NULL AND invoice_subtotal + invoice_tax <> invoice_total
UNION ALL
SELECT sale_id, 'subtotal_wrong' FROM receipts
WHERE invoice_number IS NOT NULL
  AND invoice_subtotal <> CAST(round(invoice_total / 1.19, 2) AS DECIMAL(10,2))
