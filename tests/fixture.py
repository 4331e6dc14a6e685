"""A small hand-worked order book (made up for the tests).

It covers what sampled tables rarely reach: exactly repeated lines that
merge, discount band edges, an unknown shipper and country, an order with no
lines that still sets the latest date, unshipped revenue, a salesperson with
a NULL last name, two salespeople with the same name and an older order
version that must lose to the newer one.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import SalesTables


def _ts(day: str) -> datetime:
    return datetime.fromisoformat(day + " 12:00:00")


def fixture_tables(spark) -> SalesTables:
    orders = [
        (1, 1, 1, date(2021, 3, 10), date(2021, 3, 11), "Paris", "France", _ts("2021-03-12")),
        (2, 2, 2, date(2022, 7, 1), date(2022, 7, 5), "Paris", "France", _ts("2022-07-06")),
        (3, 3, 9, date(2022, 6, 30), date(2022, 7, 10), "Lima", "Peru", _ts("2022-07-11")),
        (4, 1, 1, date(2023, 2, 28), date(2023, 3, 2), "Osaka", "Japan", _ts("2023-03-03")),
        (5, 2, 1, date(2023, 2, 27), None, "Osaka", "Japan", _ts("2023-02-27")),
        (6, 1, 1, date(2023, 8, 31), None, "Lima", "Peru", _ts("2023-08-31")),
        # An older version of order 4, still unshipped: must lose.
        (4, 2, 3, date(2023, 2, 28), None, "Kobe", "Japan", _ts("2023-02-28")),
    ]
    lines = [
        (1, 10, D("10.00"), 3, D("0"), _ts("2021-03-10")),
        (1, 12, D("5.75"), 1, D("0.2"), _ts("2021-03-10")),
        (1, 12, D("5.75"), 1, D("0.2"), _ts("2021-03-10")),
        (2, 11, D("20.00"), 2, D("0.5"), _ts("2022-07-01")),
        (2, 12, D("10.00"), 1, D("0.25"), _ts("2022-07-01")),
        (3, 12, D("25.00"), 2, D("0.6"), _ts("2022-06-30")),
        (4, 10, D("12.50"), 4, D("0.1"), _ts("2023-02-28")),
        (5, 11, D("7.00"), 1, D("0"), _ts("2023-02-27")),
    ]
    products = [
        (10, "Tea", 1, 2, D("10"), "box", False),
        (11, "Tea", 1, 3, D("20"), "box", False),
        (12, "Brie", 2, 3, D("9"), "wheel", False),
        (13, "Kefir", 2, 1, D("3"), "bottle", True),
    ]
    categories = [(1, "Drinks", None), (2, "Dairy", "cheese and milk")]
    suppliers = [(1, "Alpha", "FR"), (2, "Beta", "JP"), (3, "Gamma", None)]
    employees = [
        (1, "Ann", "Lee", "Rep", date(2020, 1, 1)),
        (2, "Bo", None, "Rep", date(2020, 1, 1)),
        (3, "Ann", "Lee", "Rep", date(2020, 1, 1)),
    ]
    regions = [("France", "Europe"), ("Japan", "Asia")]
    rows = {
        "sales_orders": orders,
        "order_details": lines,
        "products": products,
        "categories": categories,
        "suppliers": suppliers,
        "employees": employees,
        "country_regions": regions,
    }
    return SalesTables(**{name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()})
