"""Client entry points: published views by whitelisted name, reports by kind."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marquee.plans import catalog, reports, schedule
from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import Tables

# The views a client may read, by published name.
PUBLISHED_VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    "billboard": catalog.billboard,
    "screening_agenda": catalog.screening_agenda,
    "room_list": catalog.room_list,
    "tariff_list": catalog.tariff_list,
    "pass_type_list": catalog.pass_type_list,
    "attendee_accreditation": catalog.attendee_accreditation,
    "current_categories": catalog.current_categories,
    "competitors": catalog.category_competitors,
    "jurors": catalog.category_jurors,
    "scores": reports.jury_score_log,
    "review_summary": reports.review_summary,
    "reviews": reports.review_list,
    "ranking": reports.occupancy_ranking,
    "award_minutes": reports.award_minutes,
    "revenue": reports.revenue_by_type_tariff,
    "sales": reports.sales_list,
    "purchases": reports.attendee_purchases,
    "invoices": reports.invoice_detail,
    "conflicts": schedule.schedule_conflicts,
}

# Report kinds accepted by ``report_by_kind`` (matched trimmed, case-blind).
REPORT_KINDS: dict[str, Callable[[Tables], DataFrame]] = {
    "ranking": reports.occupancy_ranking,
    "acta": reports.award_minutes,
    "financiero": reports.revenue_by_type_tariff,
}


def read_published_view(t: Tables, name: str) -> DataFrame:
    """The published view ``name``; any other name is an error."""
    try:
        build = PUBLISHED_VIEWS[name]
    except KeyError:
        raise ValueError(f"unknown view {name!r}; published views: "
                         f"{', '.join(sorted(PUBLISHED_VIEWS))}") from None
    return build(t)


def report_by_kind(t: Tables, kind: str) -> DataFrame:
    """Occupancy ranking ('ranking'), award minutes ('acta') or revenue
    report ('financiero'); the kind is trimmed and compared case-blind."""
    key = (kind or "").strip().lower()
    if key not in REPORT_KINDS:
        raise ValueError(f"unknown report kind {kind!r}: use ranking, acta or financiero")
    return REPORT_KINDS[key](t)


def register_views(t: Tables) -> list[str]:
    """Register every festival table and every published view as a temporary
    view of the session, so SQL users can query them by name, e.g.
    ``spark.sql("SELECT * FROM billboard WHERE country = 'Chile'")``.
    Returns the registered names."""
    names = []
    for table in SCHEMAS:
        t.get(table).createOrReplaceTempView(table)
        names.append(table)
    for name, build in PUBLISHED_VIEWS.items():
        build(t).createOrReplaceTempView(name)
        names.append(name)
    return names
