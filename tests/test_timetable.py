"""The nested timetable holds what the flat one does, in order."""

import pytest

from marquee.plans import catalog
from marquee.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_nested_timetable(spark, folder, request):
    t = Tables(spark, request.getfixturevalue(folder))
    flat = catalog.film_timetable(t, "2024-10-01").drop("film_id")
    films = catalog.nested_timetable(t, "2024-10-01").collect()
    found = []
    for film in films:
        levels = [[d.day for d in film.days]]
        for day in film.days:
            levels.append([v.venue_name for v in day.venues])
            for venue in day.venues:
                levels.append([r.room_name for r in venue.rooms])
                for room in venue.rooms:
                    levels.append([s.time for s in room.showings])
                    found += [(s.screening_id, day.day, day.day_label, day.date_label, s.time, venue.venue_name, venue.venue_address,
                               room.room_name, s.has_qa, s.availability, s.info) for s in room.showings]
        for level in levels:
            known = [x for x in level if x is not None]
            assert known == sorted(known)
    assert sorted(map(repr, found)) == sorted(repr(tuple(r)) for r in flat.collect())
    assert len(films) == catalog.billboard_films(t).count()
