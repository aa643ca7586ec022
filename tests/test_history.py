"""The archive of article versions against a plain walk through the visits."""

import datetime
import random
from itertools import groupby

from kronika.operators import history

VISIT = "url string, fetched_at timestamp, page_id long, state string, disc long"


def walk(visits):
    """Versions of visits (url, fetched_at, page_id, state, disc), one visit after the other."""
    found = []
    for url, group in groupby(sorted(visits, key=lambda v: v[:3]), key=lambda v: v[0]):
        versions, current = [], None
        for _, at, page, state, disc in group:
            if current and versions[-1][-1] is None and state != current:
                versions[-1][-1] = at
            if state is not None and state == current:
                versions[-1][3:5] = [disc, versions[-1][4] + 1]
            elif state is not None:
                versions.append([url, len(versions) + 1, page, disc, 1, at, None])
            current = state
        found += map(tuple, versions)
    return found


def test_versions_equal_a_plain_walk(spark):
    """Made-up visits: one address has most of them, some share an instant, pages vanish and return."""
    rng = random.Random(5)
    start = datetime.datetime(2025, 1, 1)
    visits = [
        (rng.choice(["hot"] * 6 + ["a", "b", "c", "z"]), start + datetime.timedelta(minutes=rng.randrange(900)), i,
         rng.choice(["x", "x", "x", "y", None]), rng.choice([None, i])) for i in range(1500)
    ]
    got = history.page_versions(spark.createDataFrame(visits, VISIT)).collect()
    assert sorted(map(tuple, got), key=lambda v: v[:2]) == walk(visits)
    assert history.page_versions(spark.createDataFrame([], VISIT)).collect() == []
