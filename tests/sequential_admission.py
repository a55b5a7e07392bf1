"""The booking decision made one request at a time (brute force), used only by tests.

Reads the exported tables with pyarrow and decides each request in
request_id order with plain Python sets, exactly as a single database
transaction per request would.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

NAMESPACE = uuid.UUID("6f2e1c40-7a3b-4d51-9c8e-0b1d2f3a4b5c")


def _rows(source_dir, table):
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def decide(source_dir):
    shows = {r["showtime_id"]: r for r in _rows(source_dir, "showtimes")}
    seat_type = {(r["seat_id"], r["auditorium_id"]): r["seat_type"] for r in _rows(source_dir, "seats")}
    taken = defaultdict(set)
    for r in _rows(source_dir, "booking_seats"):
        taken[r["showtime_id"]].add(r["seat_id"])
    seen, requests = set(), []
    for r in _rows(source_dir, "booking_requests"):
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            requests.append(r)
    requests.sort(key=lambda r: r["request_id"])
    accepted_count = defaultdict(int)
    out = {}
    for r in requests:
        rid, sid, ids, cust = r["request_id"], r["showtime_id"], r["seat_ids"], r["customer"]
        row = dict(request_id=rid, showtime_id=sid, outcome=None, detail=None, taken_seat_ids=None,
                   booking_id=None, seats_booked=None, total_amount=None)
        out[rid] = row
        if (sid is None or ids is None or any(x is None for x in ids) or not 1 <= len(ids) <= 8
                or cust is None or not cust.get("name") or not cust.get("email")):
            row["outcome"] = "invalid_body"
            continue
        show = shows.get(sid)
        if show is None:
            row.update(outcome="showtime_not_found", detail="Showtime not found")
            continue
        if show["starts_at"] <= r["requested_at"]:
            row.update(outcome="already_started", detail="Showtime has already started")
            continue
        if len(set(ids)) != len(ids):
            row.update(outcome="duplicate_seats", detail="Duplicate seat IDs in request")
            continue
        outside = [x for x in ids if (x, show["auditorium_id"]) not in seat_type]
        if outside:
            row.update(outcome="seats_not_in_room",
                       detail="Seats not in this auditorium: " + ", ".join(outside))
            continue
        clash = sorted(set(ids) & taken[sid])
        if clash:
            row.update(outcome="seats_taken", detail="Some seats are already booked", taken_seat_ids=clash)
            continue
        taken[sid].update(ids)
        n = accepted_count[sid]
        accepted_count[sid] += 1
        total = sum((show["price_premium"] if seat_type[(x, show["auditorium_id"])] == "premium"
                     else show["price_standard"]) for x in ids)
        row.update(outcome="accepted", booking_id=str(uuid.uuid5(NAMESPACE, f"{sid}:{n}")),
                   seats_booked=len(ids), total_amount=Decimal(total).quantize(Decimal("0.01")))
    return out
