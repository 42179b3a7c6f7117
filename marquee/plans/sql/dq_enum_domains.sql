SELECT 'films.rating' AS column_name, count(*) FILTER (WHERE rating IS NOT NULL AND lower(rtrim(rating)) NOT IN ('tp', '7+', '12+', '16+', '18+')) AS invalid FROM films
UNION ALL SELECT 'films.format' AS column_name, count(*) FILTER (WHERE format IS NOT NULL AND lower(rtrim(format)) NOT IN ('digital', '35mm', 'imax')) AS invalid FROM films
UNION ALL SELECT 'films.status' AS column_name, count(*) FILTER (WHERE status IS NOT NULL AND lower(rtrim(status)) NOT IN ('postulada', 'seleccionada', 'rechazada', 'premiada')) AS invalid FROM films
UNION ALL SELECT 'attendees.accreditation_kind' AS column_name, count(*) FILTER (WHERE accreditation_kind IS NOT NULL AND lower(rtrim(accreditation_kind)) NOT IN ('prensa', 'industria', 'vip', 'jurado')) AS invalid FROM attendees
UNION ALL SELECT 'receipts.sale_type' AS column_name, count(*) FILTER (WHERE sale_type IS NOT NULL AND lower(rtrim(sale_type)) NOT IN ('entrada', 'abono')) AS invalid FROM receipts
UNION ALL SELECT 'receipts.pass_status' AS column_name, count(*) FILTER (WHERE pass_status IS NOT NULL AND lower(rtrim(pass_status)) NOT IN ('activo', 'anulado')) AS invalid FROM receipts
UNION ALL SELECT 'receipts.payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NOT NULL AND lower(rtrim(payment_method)) NOT IN ('efectivo', 'tarjeta', 'online')) AS invalid FROM receipts
UNION ALL SELECT 'receipts.payment_status' AS column_name, count(*) FILTER (WHERE payment_status IS NOT NULL AND lower(rtrim(payment_status)) NOT IN ('aprobado', 'rechazado')) AS invalid FROM receipts
UNION ALL SELECT 'box_office_requests.kind' AS column_name, count(*) FILTER (WHERE kind IS NOT NULL AND lower(rtrim(kind)) NOT IN ('ticket', 'pass', 'code')) AS invalid FROM box_office_requests
UNION ALL SELECT 'rating_requests.source' AS column_name, count(*) FILTER (WHERE source IS NOT NULL AND lower(rtrim(source)) NOT IN ('public', 'jury')) AS invalid FROM rating_requests
