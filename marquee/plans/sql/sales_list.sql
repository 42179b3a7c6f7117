SELECT r.sale_id, r.sold_at, a.first_name || ' ' || a.last_name AS buyer, r.sale_type,
       r.payment_method, r.payment_status, r.total
FROM receipts r JOIN attendees a ON a.attendee_id = r.attendee_id
