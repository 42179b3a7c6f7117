"""Helpers of the tests: small tables, normalised rows and DuckDB views."""

import datetime as dt
import decimal
import os

FESTIVAL_TABLES = ["editions", "tariffs", "pass_types", "categories", "rooms", "films",
                   "screenings", "attendees", "receipts", "access_codes",
                   "box_office_requests", "rating_requests", "festival_events",
                   "registration_requests", "sponsorships", "schedule_changes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in FESTIVAL_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def norm_rows(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def make_tables(spark, **rows):
    """A Tables handle over small in-memory tables; unnamed tables are empty."""
    from marquee.sources.schemas import SCHEMAS
    from marquee.sources.tables import Tables
    frames = {}
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        # materialise once so later jobs read checkpoint files, not Python rows
        frames[name] = df.checkpoint(eager=True) if rows.get(name) else df
    return Tables(spark, "/nonexistent", frames)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def dec(s: str) -> decimal.Decimal:
    return decimal.Decimal(s)


def load_box_office(data_dir: str):
    """The inputs of the one-by-one replay, read with DuckDB."""
    con = duck(data_dir)

    def q(sql):
        return con.execute(sql).fetchall()

    reqs = [dict(zip(["request_id", "kind", "attendee_id", "screening_id", "tariff_id", "code"], r))
            for r in q("SELECT request_id, kind, attendee_id, screening_id, tariff_id, code "
                       "FROM box_office_requests")]
    scr = dict(q("SELECT screening_id, seats_left FROM screenings"))
    rooms = dict(q("SELECT s.screening_id, r.capacity FROM screenings s "
                   "JOIN rooms r USING (room_id)"))
    att = {r[0] for r in q("SELECT attendee_id FROM attendees")}
    tar = {r[0] for r in q("SELECT tariff_id FROM tariffs")}
    codes = {}
    for c, u in q("SELECT code, used FROM access_codes"):
        k = c.rstrip().lower()
        codes[k] = codes.get(k, False) or u
    return reqs, scr, rooms, att, tar, codes
