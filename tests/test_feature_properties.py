"""Random small logs: the window-based features equal a direct computation,
and repartitioning the input changes no row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartcast.operators import activity, features

START = dt.date(2021, 3, 1)
# made-up actions: (user, item, day offset, action code or None)
ACTIONS = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(0, 7),
                             st.one_of(st.none(), st.integers(1, 5))),
                   min_size=1, max_size=60)


def _expected(actions, first, last):
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for u, i, d, code in actions:
        row = counts[(START + dt.timedelta(days=d), u, i)]
        if code in (1, 2, 3, 4):
            row[code - 1] += 1
    out = set()
    day = first
    while day <= last:
        days = [day - dt.timedelta(days=n) for n in (3, 2, 1)]
        pairs = {(u, i) for (d, u, i) in counts if d == days[2]}
        for u, i in pairs:
            if all((d, u, i) in counts for d in days):
                a, b, c = (counts[(d, u, i)] for d in days)
                nxt = counts.get((day, u, i), [0, 0, 0, 0])
                out.add((day, u, i, *c[:3], *[b[k] + c[k] for k in range(3)],
                         *[a[k] + b[k] + c[k] for k in range(3)], 1.0 if nxt[3] > 0 else 0.0))
        day += dt.timedelta(days=1)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(actions=ACTIONS)
def test_window_features_equal_direct_computation(spark, actions):
    rows = [(u, i, code, dt.datetime.combine(START + dt.timedelta(days=d), dt.time(12)))
            for u, i, d, code in actions]
    log = spark.createDataFrame(rows, "user_id bigint, item_id bigint, behavior_type int, "
                                      "time timestamp_ntz")
    first, last = START + dt.timedelta(days=3), START + dt.timedelta(days=8)
    for source in (log, log.repartition(3, "item_id")):
        daily = activity.daily_counts_all(source)
        got = features.training_rows_range(daily, first, last).collect()
        assert {tuple(r) for r in got} == _expected(actions, first, last)
        assert len(got) == len({tuple(r) for r in got})
