"""Physical plans keep filters and column pruning at the Parquet scan."""

import contextlib
import io

from marquee.operators import admission
from marquee.plans import reports
from marquee.sources.tables import Tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines()
            if line.startswith("ReadSchema: ")]


def test_request_scan_reads_only_ticket_columns(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(admission.ticket_checks(t, admission.requests_of_kind(t, "ticket")))
    requests = [s for s in _read_schemas(plan) if "request_id" in s]
    assert requests and all("code" not in s and "payment_approved" not in s for s in requests)
    assert "EqualTo(kind,ticket)" in plan


def test_vat_split_reads_two_columns(spark, sf001):
    plan = _plan(reports.vat_split(Tables(spark, sf001)))
    assert _read_schemas(plan) == ["struct<sale_id:bigint,total:decimal(10,2)>"]
