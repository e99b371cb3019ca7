"""The preview shows rows exactly as they were received."""

import os
from collections import Counter

from orderlake.plans.queries import preview_raw_orders
from orderlake.sources.tables import read_raw_orders


def test_preview_rows_come_from_the_raw_orders(spark, data_root):
    source = os.path.join(data_root, "odd")
    rows = Counter(preview_raw_orders(spark, source).collect())
    assert rows.total() == 20
    assert rows <= Counter(read_raw_orders(spark, source).collect())
