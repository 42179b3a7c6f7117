SELECT sale_id, 'no_payment' AS issue FROM receipts WHERE payment_status IS NULL
UNION ALL SELECT sale_id, 'payment_declined' FROM receipts WHERE payment_status = 'Rechazado'
UNION ALL SELECT sale_id, 'payment_mismatch' FROM receipts WHERE payment_amount <> total
UNION ALL SELECT sale_id, 'line_mismatch' FROM receipts WHERE price_paid <> total
UNION ALL SELECT sale_id, 'no_invoice' FROM receipts WHERE invoice_number IS NULL
UNION ALL SELECT sale_id, 'invoice_mismatch' FROM receipts WHERE invoice_total <> total
