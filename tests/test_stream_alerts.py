"""Tag bursts and user sessions kept by streams: the same however the stream is cut, also after a restart."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tidepool.streaming import bursts, sessions

HOUR_MS = 3_600_000
START_MS = 1_740_787_200_000  # 2025-03-01 00:00 UTC


def made_up_messages():
    """Tags used at a steady rate, with a few busy hours; all invented for the test."""
    rng = random.Random(2)
    hours = [rng.randrange(60) for _ in range(250)] + [40] * 25 + [41] * 12 + [3] * 6
    values = [json.dumps({"id": i, "createdAt": START_MS + hour * HOUR_MS + i, "hashTags": [rng.choice(["A", "a", "b"])]}) for i, hour in enumerate(hours)]
    return [*values, *values[::9], "ping", None, json.dumps({"id": -1, "createdAt": START_MS, "hashTags": ["new"] * 5})]


def expected_bursts(values, min_count, factor):
    uses = Counter()
    for value in {v for v in values if v and v != "ping"}:
        message = json.loads(value)
        uses.update(((message["createdAt"] - START_MS) // HOUR_MS, tag.lower()) for tag in message["hashTags"])
    found = set()
    for (hour, tag), count in uses.items():
        previous = sum(uses[hour - k, tag] for k in range(1, 25))
        if count >= min_count and count >= factor * previous / 24:
            found.add((dt.datetime(2025, 3, 1) + dt.timedelta(hours=hour), tag, count, previous))
    return found


class CountedState:
    """A map state held in memory that counts its calls."""

    def __init__(self):
        self.entries, self.calls = {}, 0

    def getMapState(self, *_):
        return self

    def containsKey(self, key):
        self.calls += 1
        return key in self.entries

    def getValue(self, key):
        self.calls += 1
        return self.entries[key]

    def updateValue(self, key, value):
        self.calls += 1
        self.entries[key] = value


def test_many_days_of_a_tag_take_few_state_calls():
    rng = random.Random(5)
    state, uses, latest = CountedState(), Counter(), {}
    tags = bursts.TagHours(4, 2.5)
    tags.init(state)
    for _ in range(3):
        added = Counter(483_000 + rng.randrange(1_500) for _ in range(2_500))
        uses += added
        rows = pd.DataFrame({"hour": list(added), "n": list(added.values())})
        before = state.calls
        for changes in tags.handleInputRows(("a",), iter([rows]), None):
            latest |= {hour: (count, previous) for _, hour, count, previous in changes.itertuples(index=False)}
        assert state.calls - before < 20
        found = {hour: figures for hour, figures in latest.items() if bursts.bursts(*figures, 4, 2.5)}
        sums = {hour: sum(uses[hour - k] for k in range(1, 25)) for hour in uses}
        assert found == {hour: (n, sums[hour]) for hour, n in uses.items() if n >= 4 and n * 24 >= 2.5 * sums[hour]}
        assert found


def expected_sessions(rows, gap):
    users = defaultdict(set)
    for event, user, time in rows:
        if user is not None and time is not None:
            users[user].add((time, event))
    found = []
    for user, events in users.items():
        current = []
        for time, event in sorted(events):
            if current and time - current[-1][0] >= gap:
                found.append((user, current[0][0], current[-1][0], len({e for _, e in current})))
                current = []
            current.append((time, event))
        found.append((user, current[0][0], current[-1][0], len({e for _, e in current})))
    return sorted(found)
