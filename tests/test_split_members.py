"""Members parsed in pieces give the records of members parsed whole. All members are made up for the test."""

from __future__ import annotations

import io
import random

import pytest

from feeds import archives_df, zip_bytes
from test_later_loads import damaged, packed
from transitlake.sources import archives as zips

HEADER = "stop_id,stop_name,extra,stop_lat,stop_lon"
COLUMNS = ("archive_id", "is_valid", "member", *zips.VALUE_COLUMNS)


def stops(names: list[str], end: str = "\n", last: str = "\n") -> str:
    return end.join([HEADER, *[f"{i},{name},,43.{i},-79" for i, name in enumerate(names)]]) + last


ODD = ["Quay", '"Mill, north"', '"Road\nnorth"', '"a ""b"" c"', "", '""', "Côte", "x" * 300, '"\r\n\n"', "NA"]
MEMBERS = {
    "plain": stops([f"Stop {i}" for i in range(900)]),
    "quoted": stops(random.Random(3).choices(ODD, k=900)),
    "crlf": "﻿" + stops(random.Random(4).choices(ODD, k=400), "\r\n", ""),
    "quotes within fields": stops([*ODD * 9, '5" pipe', *ODD * 9, 'a"b"c', *ODD]),
    "ragged": stops(ODD * 9) + "7\n8,a,b,c,d,e,f\n\n" + stops(ODD * 9),
    "one long quote": stops(["Quay"] * 50) + '9,"' + "line\n" * 900,
    "blank lines first": "\n\r\n" + stops(ODD * 9),
    "header only": HEADER + "\n",
    "header without end": HEADER,
    "empty": "",
}


def test_pieces_hold_whole_records(spark, monkeypatch):
    monkeypatch.setattr(zips, "PIECE_BYTES", 700)
    given = [(i, "city", zip_bytes({"stops.txt": text, "other.txt": "x"})) for i, text in enumerate(MEMBERS.values())]
    given += [(90, "city", b"no archive"), (91, "city", damaged(packed(stops=MEMBERS["plain"], routes="route_id\n1\n")))]
    df = archives_df(spark, given)
    whole, split = zips.member_records(df), zips.split_records(df, split_from=1)
    sort = lambda rows: sorted(rows, key=lambda r: (r.archive_id, r.member or "", r.record_no if r.record_no is not None else -9))
    expected, actual = sort(whole.collect()), sort(split.collect())
    for i, name in [*enumerate(MEMBERS), (90, "no archive")]:
        rows = lambda found: [tuple(r[c] for c in COLUMNS) for r in found if r.archive_id == i]
        assert rows(actual) == rows(expected), name
    # The damaged member is marked, however many of its records were read.
    marked = lambda found: {r.member for r in found if r.record_no == zips.UNREADABLE}
    assert marked(actual) == marked(expected) and "stops.txt" in marked(actual)


@pytest.mark.parametrize("name,pieces", [("plain", True), ("quoted", True), ("crlf", True), ("quotes within fields", False)])
def test_which_members_are_cut(monkeypatch, name, pieces):
    monkeypatch.setattr(zips, "PIECE_BYTES", 700)
    sizes = zips._piece_sizes(io.BytesIO(MEMBERS[name].encode()))
    assert (sizes is not None and len(sizes) > 5) == pieces
