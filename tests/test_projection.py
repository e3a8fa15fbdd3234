"""Stock projection: the recursion of each size, week by week."""

import datetime as dt
import os
from collections import Counter, defaultdict

from shelfwise.plans import jobs

AS_OF = dt.date(2025, 6, 15)


def test_projection_follows_the_recursion(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "odd")
    rows = jobs.stock_projection_weekly(spark, folder, AS_OF).collect()
    cover = jobs.weeks_of_cover(spark, folder, AS_OF).collect()
    # Two spellings of a size can share a label; those keys occur twice and are left out here.
    once = {k for k, n in Counter((r.sku, r.size, r.product_id) for r in cover).items() if n == 1}
    start = {(r.sku, r.size, r.product_id): (float(r.available_count), max(0.0, r.weekly_rate or 0.0)) for r in cover}
    weeks = defaultdict(dict)
    for r in rows:
        weeks[r.sku, r.size, r.product_id][r.week] = (r.inbound, r.projected)
    assert len(once) > 100 and len(rows) == 12 * len(cover)
    for key in once:
        level, demand = start[key]
        for week in range(1, 13):
            inbound, projected = weeks[key][week]
            level = max(0.0, level + inbound - demand)
            assert abs(level - projected) < 1e-9
