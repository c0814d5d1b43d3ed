"""A small made-up network: two trams sharing a stop, a ferry on Sundays, a night bus that rings round past midnight."""

ROUTES = [
    ("T1", "Harbour Trams", "1", "Quay - Mill", "0"),
    ("T2", "Harbour Trams", "2", "Mill - Castle", "0"),
    ("N1", "Harbour Trams", "N1", "Night ring", "3"),
    ("F1", "Island Ferries", "F", "Quay - Island", "4"),
]
# No trip calls at the depot.
STOPS = [
    ("quay", "Quay", 43.64, -79.38),
    ("mill", "Old Mill", 43.65, -79.4),
    ("castle", "Castle Gate", 43.67, -79.41),
    ("island", "Island Pier", 43.62, -79.37),
    ("depot", "Depot", 43.7, -79.45),
]
TRIPS = [
    ("T1", "WEEKDAY", "t1-out", "Mill", "0"),
    ("T1", "WEEKDAY", "t1-back", "Quay", "1"),
    ("T2", "WEEKDAY", "t2-out", "Castle", "0"),
    ("N1", "WEEKDAY", "n1-ring", "Ring", "0"),
    ("F1", "SUNDAY", "f1-out", "Island", "0"),
]
# Hours have one or two digits and pass 24; the ring calls at the quay twice.
STOP_TIMES = [(trip, time, time, stop, at) for trip, calls in {
    "t1-out": [("quay", "7:00:00"), ("mill", "7:10:00")],
    "t1-back": [("mill", "7:30:00"), ("quay", "7:40:00")],
    "t2-out": [("mill", "9:50:00"), ("castle", "10:05:00")],
    "n1-ring": [("quay", "23:50:00"), ("mill", "24:10:00"), ("castle", "24:30:00"), ("quay", "24:50:00")],
    "f1-out": [("quay", "9:05:00"), ("island", "9:30:00")],
}.items() for at, (stop, time) in enumerate(calls, start=1)]
