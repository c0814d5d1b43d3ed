"""The marts worked out row by row in plain Python, as expected results for small tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

NOTHING = defaultdict(lambda: None)
MODES = {"0": "Tram / Streetcar", "1": "Subway / Metro", "2": "Rail", "3": "Bus", "4": "Ferry", "5": "Cable Car", "7": "Funicular"}


def by(rows: list[dict], column: str) -> dict:
    found = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            found[row[column]].append(row)
    return found


def staged(tables: dict[str, list[dict]]) -> SimpleNamespace:
    """Staged rows of each table and their lookups by id."""
    known = lambda name, *ids: [r for r in tables[name] if all(r[i] is not None for i in ids)]
    s = SimpleNamespace(routes=known("routes", "route_id"), stops=known("stops", "stop_id"), trips=known("trips", "trip_id"),
                        times=known("stop_times", "trip_id", "stop_id"))
    s.route, s.stop, s.trip = by(s.routes, "route_id"), by(s.stops, "stop_id"), by(s.trips, "trip_id")
    s.route_trips, s.trip_times, s.stop_times = by(s.trips, "route_id"), by(s.times, "trip_id"), by(s.times, "stop_id")
    return s


def matches(index: dict, key) -> list[dict]:
    """Rows with this key, or one row of nulls."""
    return index.get(key) or [NOTHING]


def distinct(rows: list[dict], column: str) -> int:
    return len({r[column] for r in rows} - {None})


def grouped(rows) -> dict:
    found = defaultdict(list)
    for key, value in rows:
        found[key].append(value)
    return found


def trip_stops(s) -> list[tuple]:
    return [(c["trip_id"], c["stop_id"], c["stop_sequence"], c["arrival_time"], c["departure_time"],
             p["stop_name"], p["stop_lat"], p["stop_lon"], t["route_id"], t["trip_headsign"], t["direction_id"],
             r["route_short_name"], r["route_long_name"])
            for c in s.times for p in matches(s.stop, c["stop_id"]) for t in matches(s.trip, c["trip_id"])
            for r in matches(s.route, t["route_id"])]


def stops_per_route(s) -> list[tuple]:
    groups = grouped(((r["route_short_name"], r["route_long_name"]), c)
                     for c in s.times for t in matches(s.trip, c["trip_id"]) for r in matches(s.route, t["route_id"]))
    return [(*names, distinct(calls, "stop_id"), distinct(calls, "trip_id")) for names, calls in groups.items()]


def busiest_routes(s) -> list[tuple]:
    groups = grouped(((r["route_short_name"], r["route_long_name"], r["route_type"]), (t, c))
                     for r in s.routes for t in matches(s.route_trips, r["route_id"]) for c in matches(s.trip_times, t["trip_id"]))
    result = []
    for names, pairs in groups.items():
        trips = distinct([t for t, _ in pairs], "trip_id")
        events = sum(c is not NOTHING for _, c in pairs)
        average = (Decimal(events) / trips).quantize(Decimal("0.01"), ROUND_HALF_UP) if trips else None
        result.append((*names, trips, distinct([c for _, c in pairs], "stop_id"), events, average))
    return result


def stop_popularity(s) -> list[tuple]:
    groups = grouped(((p["stop_id"], p["stop_name"], p["stop_lat"], p["stop_lon"]), (c, t))
                     for p in s.stops for c in matches(s.stop_times, p["stop_id"]) for t in matches(s.trip, c["trip_id"]))
    times = lambda pairs, column: [c[column] for c, _ in pairs if c[column] is not None]
    return [(*stop, sum(c is not NOTHING for c, _ in pairs), distinct([t for _, t in pairs], "route_id"),
             min(times(pairs, "arrival_time"), default=None), max(times(pairs, "departure_time"), default=None))
            for stop, pairs in groups.items()]


def direction_analysis(s) -> list[tuple]:
    groups = grouped(((r["route_short_name"], r["route_long_name"], t["direction_id"], t["trip_headsign"]), (t, c))
                     for t in s.trips if t["direction_id"] is not None
                     for r in matches(s.route, t["route_id"]) for c in matches(s.trip_times, t["trip_id"]))
    return [(short, long, way, {"0": "Outbound", "1": "Inbound"}.get(way, "Unknown"), sign,
             distinct([t for t, _ in pairs], "trip_id"), distinct([c for _, c in pairs], "stop_id"))
            for (short, long, way, sign), pairs in groups.items()]


def route_type_summary(s) -> list[tuple]:
    return [(MODES.get(code, "Unknown"), distinct(rows, "route_id"), distinct(rows, "route_short_name"))
            for code, rows in grouped((r["route_type"], r) for r in s.routes).items()]


MARTS = {"fct_trip_stops": trip_stops, "fct_stops_per_route": stops_per_route, "fct_busiest_routes": busiest_routes,
         "materialize_table": busiest_routes, "fct_stop_popularity": stop_popularity,
         "fct_direction_analysis": direction_analysis, "fct_route_type_summary": route_type_summary}
