"""Seats handed out from keyed state, against requests served one by one (made-up rows)."""

import random

import pandas as pd

from marquee.streaming.tickets import NO_LIMIT, Seats


class Value:
    """A state value in memory."""

    kept = None

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.kept is not None

    def get(self):
        return self.kept

    def update(self, value):
        self.kept = value


def one_by_one(requests, seats):
    out = {}
    for i, tariff_ok in sorted(set(requests)):
        out[i] = "sold_out" if seats <= 0 else None if tariff_ok else "tariff_not_found"
        seats -= out[i] is None
    return out


def test_any_split_gives_the_same_decisions():
    rng = random.Random(3)
    for _ in range(60):
        requests = [(i, rng.random() < 0.7) for i in range(rng.randint(1, 40))]
        requests = sorted(requests + rng.choices(requests, k=5))
        seats = rng.choice([-1, 0, 1, 5, 20, NO_LIMIT])
        expected = one_by_one(requests, seats)
        keeper, got = Seats(), {}
        keeper.init(Value())
        while requests:
            size = rng.randint(1, len(requests))
            batch, requests = requests[:size], requests[size:]
            rng.shuffle(batch)
            rows = pd.DataFrame(batch, columns=["request_id", "tariff_ok"]).assign(seats_start=seats, price=1)
            pieces = [rows.iloc[a:a + 7] for a in range(0, size, 7)]
            for out in keeper.handleInputRows((1,), iter(pieces), None):
                for i, reason in zip(out["request_id"], out["reason"]):
                    assert i not in got or got[i] == reason == "sold_out"
                    got[i] = reason
        assert got == expected


def test_one_call_serves_many_screenings():
    """Each screening keeps its own seats and last request between batches."""
    rng = random.Random(5)
    seats = {s: rng.choice([0, 2, 9]) for s in range(30)}
    requests = [(i, rng.randrange(30), rng.random() < 0.7) for i in range(600)]
    keeper, got = Seats(), {}
    keeper.init(Value())
    for batch in (requests[:250], requests[200:600]):
        rng.shuffle(batch)
        rows = pd.DataFrame(batch, columns=["request_id", "screening_id", "tariff_ok"]).assign(price=1)
        rows["seats_start"] = rows["screening_id"].map(seats)
        for out in keeper.handleInputRows((1,), iter([rows[:90], rows[90:]]), None):
            for i, reason in zip(out["request_id"], out["reason"]):
                assert i not in got or got[i] == reason == "sold_out"
                got[i] = reason
    assert got == {i: r for s in seats for i, r in one_by_one([(i, ok) for i, at, ok in requests if at == s], seats[s]).items()}
