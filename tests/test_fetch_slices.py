"""Time slices of a feed: coverage against brute force, and balanced bounds.
All requests and times are made up for the test."""

import datetime as dt
import random

from panelcast.operators.intervals import gap_after

START = dt.datetime(2024, 1, 1)


def test_gaps_equal_brute_force(spark):
    """Overlapping, touching, nested, repeated and far windows of many runs."""
    rng = random.Random(6)
    spans = []
    for run in range(300):
        for _ in range(rng.randrange(1, 9)):
            a = rng.randrange(30)
            spans.append((run, START + dt.timedelta(days=a), START + dt.timedelta(days=a + rng.randrange(1, 9))))
    table = spark.createDataFrame(spans, "run_id long, since timestamp_ntz, until timestamp_ntz")
    want = {}
    for run, _, end in spans:
        own = [s for s in spans if s[0] == run]
        after = [s[1] for s in own if s[1] > end]
        want[run, end] = None if any(s[1] <= end < s[2] for s in own) or not after else min(after)
    assert {(r["run_id"], r["until"]): r["gap_until"] for r in gap_after(table, ["run_id"]).collect()} == want
    assert None in want.values() and len({v for v in want.values()}) > 5
