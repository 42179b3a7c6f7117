"""Plain one-by-one replays of the box office and the schedule, used by the
tests as the brute-force version of the distributed operators."""

from __future__ import annotations


def replay(requests, screenings, rooms, attendees, tariffs, codes, kinds=("ticket", "code")):
    """requests: dicts with request_id, kind, attendee_id, screening_id,
    tariff_id, code.  screenings: {id: seats_left}; rooms: {screening_id:
    capacity}; attendees, tariffs: sets of ids; codes: {key: used}.
    Returns {request_id: reason or None}."""
    seats = {}
    for sid, left in screenings.items():
        seats[sid] = left if left is not None else rooms.get(sid)
    used = dict(codes)
    out = {}
    seen = set()
    for r in sorted(requests, key=lambda r: r["request_id"]):
        rid = r["request_id"]
        if rid in seen or r["kind"] not in kinds:
            continue
        seen.add(rid)
        sid = r["screening_id"]
        if r["kind"] == "ticket":
            if r["attendee_id"] is None or r["attendee_id"] not in attendees:
                out[rid] = "attendee_not_found"
            elif sid is None or sid not in screenings:
                out[rid] = "screening_not_found"
            elif seats[sid] is not None and seats[sid] <= 0:
                out[rid] = "sold_out"
            elif r["tariff_id"] is None or r["tariff_id"] not in tariffs:
                out[rid] = "tariff_not_found"
            else:
                out[rid] = None
                if seats[sid] is not None:
                    seats[sid] -= 1
        else:
            key = None if r["code"] is None else r["code"].rstrip().lower()
            if key is None or key not in used:
                out[rid] = "code_not_found"
            elif used[key]:
                out[rid] = "code_used"
            elif sid is None or sid not in screenings:
                out[rid] = "screening_not_found"
            elif seats[sid] is not None and seats[sid] <= 0:
                out[rid] = "sold_out"
            else:
                out[rid] = None
                used[key] = True
                if seats[sid] is not None:
                    seats[sid] -= 1
    return out


def greedy_schedule(rows):
    """rows: dicts screening_id, room_id, start, end (None when the film is
    missing), static_reason (film checks) and late_reason (room / price).
    Returns {screening_id: reason or None}."""
    accepted = {}
    out = {}
    for r in sorted(rows, key=lambda r: r["screening_id"]):
        sid = r["screening_id"]
        if r["static_reason"]:
            out[sid] = r["static_reason"]
            continue
        busy = any(r["start"] < e and s < r["end"]
                   for (s, e) in accepted.get(r["room_id"], []))
        if busy:
            out[sid] = "room_busy"
        elif r["late_reason"]:
            out[sid] = r["late_reason"]
        else:
            out[sid] = None
            accepted.setdefault(r["room_id"], []).append((r["start"], r["end"]))
    return out
