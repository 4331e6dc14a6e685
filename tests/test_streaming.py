"""The streaming monthly revenue job over files that land in waves, with a restart before each.

The lines and order versions are made up for the test; the second wave holds
lines loaded long after their order (late lines) and lines of an unknown order.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal as D

from orderlens.sources.schemas import ORDER_DETAILS, SALES_ORDERS
from orderlens.streaming.monthly_revenue import monthly_revenue, revenue_table, start_monthly_revenue_stream


def _order(order_id, day, updated):
    return (order_id, 1, 1, day, None, "C", "X", datetime.fromisoformat(updated))


ORDERS = [
    _order(1, date(2023, 1, 10), "2023-01-10 09:00"),
    _order(2, date(2023, 2, 3), "2023-02-03 09:00"),
    # A newer version moves order 2 into March: its lines count in March.
    _order(2, date(2023, 3, 1), "2023-03-02 09:00"),
    _order(3, date(2023, 3, 15), "2023-03-15 09:00"),
]

WAVE_1 = [
    (1, 10, D("2.5000"), 4, D("0"), datetime(2023, 1, 10, 10)),
    (1, 10, D("2.5000"), 4, D("0"), datetime(2023, 1, 10, 10)),
    (2, 11, D("10.0000"), 1, D("0.1"), datetime(2023, 2, 3, 10)),
]
WAVE_2 = [
    (1, 12, D("1.0000"), 3, D("0"), datetime(2023, 6, 1, 10)),
    (3, 11, None, 2, D("0"), datetime(2023, 3, 16, 10)),
    (3, 10, D("4.0000"), 1, D("0"), datetime(2023, 3, 16, 10)),
    (99, 10, D("5.0000"), 1, D("0"), datetime(2023, 3, 16, 10)),
]


def test_monthly_revenue_follows_lines_and_orders_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="orderlens-stream-")
    landing = {name: os.path.join(root, name) for name in ("lines", "versions")}

    def run(lines, versions):
        """Land some files, then start the stream anew and let it read them."""
        for rows, schema, path in ((lines, ORDER_DETAILS, landing["lines"]), (versions, SALES_ORDERS, landing["versions"])):
            spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(path)
        streams = [
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)
            for schema, path in ((ORDER_DETAILS, landing["lines"]), (SALES_ORDERS, landing["versions"]))
        ]
        table = revenue_table(spark, f"{root}/revenue")
        start_monthly_revenue_stream(*streams, table, f"{root}/checkpoint", trigger={"availableNow": True}).awaitTermination()
        result = monthly_revenue(table)
        assert result.schema["revenue"].dataType.simpleString() == "decimal(38,4)"
        return {r.ordermonth: (r.revenue, r.lines) for r in result.collect()}

    # Order 3's line comes before its order.
    assert run([*WAVE_1, WAVE_2[1]], ORDERS[:2]) == {"2023-01": (D("20"), 2), "2023-02": (D("10"), 1)}
    # Order 2 moves to March with its revenue; order 3 arrives, and its line has no price.
    assert run([], ORDERS[2:]) == {"2023-01": (D("20"), 2), "2023-03": (D("10"), 2)}
    # Late lines, a line of an unknown order, and an old version that changes nothing.
    late = _order(2, date(2022, 1, 1), "2022-01-01 09:00")
    assert run([WAVE_2[0], *WAVE_2[2:]], [late]) == {"2023-01": (D("23"), 3), "2023-03": (D("14"), 3)}
    # A month whose lines all lack a price has no revenue.
    priceless = (5, 10, None, 1, D("0"), datetime(2023, 7, 1))
    assert run([priceless], [_order(5, date(2023, 7, 1), "2023-07-01 09:00")])["2023-07"] == (None, 1)
    # Orders are followed in a table, not in state that executors hold in memory and update one order at a time.
    assert not os.path.exists(f"{root}/checkpoint/state")
