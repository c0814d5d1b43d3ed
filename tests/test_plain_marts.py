"""Every mart job equals the row-by-row evaluation of its definition."""

from __future__ import annotations

import pytest
from compare import bag, diff
from conftest import table_folder
from plain_marts import MARTS, staged

from transitlake import jobs
from transitlake.sources.tables import read_raw_tables


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_marts(spark, folder):
    path = table_folder(folder)
    raw = read_raw_tables(spark, path).as_dict()
    rows = staged({name: [r.asDict() for r in df.collect()] for name, df in raw.items()})
    for name, evaluate in MARTS.items():
        expected = bag(evaluate(rows))
        actual = bag([tuple(r) for r in getattr(jobs, name)(spark, path).collect()])
        assert expected == actual, f"{name}\n{diff(expected, actual)}"
