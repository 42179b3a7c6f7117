"""Text keys and display labels as Spark column expressions."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which stored text compares: case, accents and trailing
# blanks are ignored; leading blanks count.
FOLDED = "UNICODE_CI_AI_RTRIM"

def _latin_letters() -> dict[str, str]:
    """Capitals and letters with accents, each with the plain letter to which it compares equal."""
    plain = {c: c.lower() for c in string.ascii_uppercase}
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)):
        letter, *marks = unicodedata.normalize("NFD", chr(code))
        if letter in string.ascii_letters and marks:
            plain[chr(code)] = letter.lower()
    return plain


LATIN = _latin_letters()

# Weekday labels Monday..Sunday and month labels January..December, as the
# festival's pages print them.
WEEKDAYS = ["LUN", "MAR", "MIÉ", "JUE", "VIE", "SÁB", "DOM"]
MONTHS = ["ENE", "FEB", "MAR", "ABR", "MAY", "JUN", "JUL", "AGO", "SEP", "OCT", "NOV", "DIC"]

FULL_STAR = "★"
EMPTY_STAR = "☆"


def folded(c: Column) -> Column:
    """Value compared and grouped ignoring case, accents and trailing blanks."""
    return F.collate(c, FOLDED)


def plain_spelling(c: Column) -> Column:
    """The text in small letters without accents and trailing blanks; ``folded`` takes both for equal."""
    return F.translate(F.rtrim(c), "".join(LATIN), "".join(LATIN.values()))


def is_plain(c: Column) -> Column:
    """True for a ``plain_spelling`` that ``folded`` takes for equal to no other plain one:
    it has printable ASCII characters only."""
    return ~c.rlike("[^ -~]")


def code_key(c: Column) -> Column:
    """Matching key of an access code: case and trailing blanks ignored."""
    return F.lower(F.rtrim(c))


def in_labels(c: Column, labels) -> Column:
    """True when ``c`` equals one of ``labels`` ignoring case and trailing
    blanks; null when ``c`` is null."""
    key = F.lower(F.rtrim(c))
    return key.isin([s.lower() for s in labels])


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing space characters only; empty becomes null."""
    trimmed = F.trim(c)
    return F.when(trimmed != "", trimmed)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one blank (null when either is null)."""
    return F.concat(first, F.lit(" "), last)


def duration_label(minutes: Column) -> Column:
    """'1h 52m' from 112, '45m' under an hour, '0m' for zero."""
    m = minutes.cast("int")
    hours = F.floor(m / 60).cast("int")
    rest = F.lpad((m % 60).cast("string"), 2, "0")
    return F.when(m >= 60, F.concat(hours.cast("string"), F.lit("h "), rest, F.lit("m"))) \
        .otherwise(F.concat(m.cast("string"), F.lit("m")))


def money_label(amount: Column) -> Column:
    """'Bs 1,250.00'; negatives read 'Bs -5.00'."""
    return F.concat(F.lit("Bs "), F.format_number(F.round(amount, 2), 2))


def availability_band(seats_left: Column, capacity: Column) -> Column:
    """Seat availability: lleno / alta / media / baja; null without a counter."""
    ratio = F.when(capacity == 0, F.lit(0.0)).otherwise(
        seats_left.cast("double") / capacity.cast("double"))
    return (F.when(seats_left.isNull(), F.lit(None).cast("string"))
            .when(seats_left <= 0, "lleno")
            .when(ratio >= 0.6, "alta")
            .when(ratio >= 0.3, "media")
            .otherwise("baja"))


def weekday_label(day: Column) -> Column:
    """Spanish three-letter weekday of a date (Monday first)."""
    return F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS]), F.weekday(day) + 1)


def date_label(day: Column) -> Column:
    """'05/JUN': two-digit day and Spanish month abbreviation."""
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(day))
    return F.concat(F.lpad(F.dayofmonth(day).cast("string"), 2, "0"), F.lit("/"), month)


def star_label(average: Column) -> Column:
    """n full stars then 5 - n empty ones, n = average rounded half up."""
    n = F.round(average, 0).cast("int")
    return F.concat(F.repeat(F.lit(FULL_STAR), n), F.repeat(F.lit(EMPTY_STAR), F.lit(5) - n))


def tariff_label(name: Column, pct: Column) -> Column:
    """'Cine Club (12% dto.)': the discount's integer part."""
    return F.concat(name, F.lit(" ("), pct.cast("int").cast("string"), F.lit("% dto.)"))


def padded_number(n: Column, width: int) -> Column:
    """Number left-padded with '0' to ``width`` characters, cut when longer."""
    return F.lpad(n.cast("string"), width, "0")


def access_code(sale_id: Column, serial: Column) -> Column:
    """Access code of a pass sale, 'ACC-0042-001'; longer numbers are never cut, so codes stay unique."""
    def padded(n: Column, width: int) -> Column:
        digits = n.cast("string")
        return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0"))

    return F.concat(F.lit("ACC-"), padded(sale_id, 4), F.lit("-"), padded(serial, 3))


def with_nationality(name: Column, nationality: Column) -> Column:
    """'Ana Paz · Chile', or just the name when the nationality is missing."""
    return F.concat(name, F.coalesce(F.concat(F.lit(" · "), nationality), F.lit("")))


def colour_class(item_id: Column, palette: int = 6) -> Column:
    """Colour slot 1..palette cycling with the id (for cards and posters)."""
    return (F.pmod(item_id, F.lit(palette)) + 1).cast("int")


def parse_form_datetime(text: Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM' as sent by date-time form fields."""
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd'T'HH:mm"))
