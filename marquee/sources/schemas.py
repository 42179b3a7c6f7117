"""Declared schemas of the festival tables, their enumerated domains and row rules.

Every table is read with one of these ``StructType``s; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I, _B = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType()
_SH, _BY = T.ShortType(), T.ByteType()
_D, _TS = T.DateType(), T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_PCT = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "editions": _schema(("edition_id", _L), ("year", _SH), ("name", _S),
                        ("starts_on", _D), ("ends_on", _D)),
    "tariffs": _schema(("tariff_id", _L), ("name", _S), ("discount_pct", _PCT)),
    "pass_types": _schema(("pass_type_id", _L), ("name", _S), ("description", _S),
                          ("base_price", _MONEY), ("accesses", _I)),
    "categories": _schema(("category_id", _L), ("edition_id", _L), ("name", _S),
                          ("description", _S), ("juror_ids", T.ArrayType(_L)),
                          ("winner_film_id", _L), ("awarded_on", _D)),
    "rooms": _schema(("room_id", _L), ("venue_id", _L), ("venue_name", _S),
                     ("venue_address", _S), ("city", _S), ("room_name", _S),
                     ("capacity", _L)),
    "films": _schema(("film_id", _L), ("edition_id", _L), ("title", _S),
                     ("production_year", _SH), ("duration_min", _SH), ("country", _S),
                     ("synopsis", _S), ("rating", _S), ("format", _S), ("status", _S),
                     ("poster", _S), ("genres", T.ArrayType(_S)),
                     ("category_ids", T.ArrayType(_L))),
    "screenings": _schema(("screening_id", _L), ("film_id", _L), ("room_id", _L),
                          ("starts_at", _TS), ("base_price", _MONEY), ("has_qa", _B),
                          ("seats_left", _I)),
    "attendees": _schema(("attendee_id", _L), ("first_name", _S), ("last_name", _S),
                         ("email", _S), ("phone", _S), ("birth_date", _D),
                         ("username", _S), ("accreditation_kind", _S),
                         ("accreditation_edition_id", _L), ("registered_at", _TS)),
    "receipts": _schema(("sale_id", _L), ("attendee_id", _L), ("sale_type", _S),
                        ("sold_at", _TS), ("total", _MONEY), ("tariff_id", _L),
                        ("price_paid", _MONEY), ("screening_id", _L),
                        ("pass_type_id", _L), ("line_code", _S), ("pass_status", _S),
                        ("payment_method", _S), ("payment_amount", _MONEY),
                        ("payment_status", _S), ("paid_at", _TS),
                        ("invoice_number", _S), ("invoiced_at", _TS),
                        ("invoice_subtotal", _MONEY), ("invoice_tax", _MONEY),
                        ("invoice_total", _MONEY)),
    "access_codes": _schema(("code_id", _L), ("sale_id", _L), ("code", _S),
                            ("used", _B), ("screening_id", _L), ("used_at", _TS)),
    "box_office_requests": _schema(("request_id", _L), ("request_ts", _TS), ("kind", _S),
                                   ("attendee_id", _L), ("screening_id", _L),
                                   ("tariff_id", _L), ("pass_type_id", _L),
                                   ("payment_approved", _B), ("code", _S)),
    "rating_requests": _schema(("request_id", _L), ("request_ts", _TS), ("source", _S),
                               ("film_id", _L), ("rater_id", _L), ("category_id", _L),
                               ("rating", _BY), ("comment", _S)),
    "festival_events": _schema(("event_id", _L), ("edition_id", _L), ("venue_id", _L), ("kind", _S),
                               ("name", _S), ("starts_at", _TS), ("duration_min", _SH),
                               ("capacity", _L), ("seats_left", _L), ("fee", _MONEY)),
    "registration_requests": _schema(("request_id", _L), ("request_ts", _TS), ("kind", _S),
                                     ("attendee_id", _L), ("event_id", _L), ("tariff_id", _L),
                                     ("first_name", _S), ("last_name", _S), ("email", _S),
                                     ("username", _S), ("password", _S), ("phone", _S)),
    "sponsorships": _schema(("sponsorship_id", _L), ("edition_id", _L), ("sponsor", _S), ("kind", _S),
                            ("amount", T.DecimalType(12, 2))),
    "schedule_changes": _schema(("change_id", _L), ("requested_at", _TS), ("screening_id", _L), ("room_id", _L),
                                ("film_id", _L), ("starts_at", _TS)),
}

# Allowed labels of the enumerated columns, in their declared (sort) order.
ENUMS: dict[str, tuple[str, ...]] = {
    "films.rating": ("TP", "7+", "12+", "16+", "18+"),
    "films.format": ("Digital", "35mm", "IMAX"),
    "films.status": ("Postulada", "Seleccionada", "Rechazada", "Premiada"),
    "attendees.accreditation_kind": ("Prensa", "Industria", "VIP", "Jurado"),
    "receipts.sale_type": ("Entrada", "Abono"),
    "receipts.pass_status": ("Activo", "Anulado"),
    "receipts.payment_method": ("Efectivo", "Tarjeta", "Online"),
    "receipts.payment_status": ("Aprobado", "Rechazado"),
    "box_office_requests.kind": ("ticket", "pass", "code"),
    "rating_requests.source": ("public", "jury"),
}

# Film statuses that may be put on screen.
SHOWABLE_STATUSES = ("Seleccionada", "Premiada")
