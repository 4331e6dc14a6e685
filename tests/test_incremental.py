"""Batch-by-batch maintenance equals recomputing from everything received.

The order versions and lines are made up for the test.  Batches arrive out
of order, carry exact repeats and late older versions, are replayed, and some
are cut off by a stop while a table is being written.
"""

from __future__ import annotations

import random
import tempfile
from datetime import date, datetime
from pathlib import Path

import pytest

from orderlens.plans import fact as fact_plan
from orderlens.plans.publish import publish, read_published
from orderlens.sources.schemas import ORDER_DETAILS, SALES_ORDERS
from orderlens.streaming.change_table import ChangeTable, newest_batch
from orderlens.streaming.current_orders import current_orders_table, merge_order_versions, monthly_status_counts, status_table
from orderlens.streaming.incremental_fact import IncrementalFact
from orderlens.streaming.orders_by_day import OrdersByDay
from tests.fixture import fixture_tables
from tests.oracle import compare_rows


def _v(order_id, updated, shipped=None, city="Paris", order_day=date(2023, 1, 5)):
    return (order_id, 1, 1, order_day, shipped, city, "France", datetime.fromisoformat(updated))


VERSION_BATCHES = [
    [_v(1, "2023-01-05 10:00"), _v(2, "2023-01-06 10:00"), _v(2, "2023-01-06 10:00")],
    [_v(1, "2023-02-01 10:00", shipped=date(2023, 2, 1), city="Lyon"), _v(3, "2023-02-02 10:00", order_day=date(2023, 2, 2))],
    # A late, older version of order 1 and a version moving order 2 to another month.
    [_v(1, "2023-01-20 10:00", city="Old"), _v(2, "2023-03-01 10:00", order_day=date(2023, 3, 1))],
]


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _latest_brute_force(batches):
    best = {}
    for batch in batches:
        for row in batch:
            if row[0] not in best or row[7] > best[row[0]][7]:
                best[row[0]] = row
    return sorted(best.values())


class Stop(Exception):
    """Stands for the loss of the process."""


def _stop_before_commit(monkeypatch, folder):
    """The next batch of the table in ``folder`` is written, but the process stops before its commit."""
    commit = ChangeTable._commit

    def stopping(self, batch_id, attempt):
        if self.location.endswith(folder):
            raise Stop
        commit(self, batch_id, attempt)

    monkeypatch.setattr(ChangeTable, "_commit", stopping)


def _files(location):
    return {str(p): p.stat().st_mtime_ns for p in Path(location).rglob("*.parquet")}


def test_current_orders_merge_is_order_and_replay_independent(spark):
    location = tempfile.mkdtemp(prefix="orderlens-current-")
    table, status = current_orders_table(spark, f"{location}/orders", buckets=4), status_table(spark, f"{location}/status")
    order = [0, 2, 1]
    for batch_id, idx in enumerate(order):
        merge_order_versions(table, _rows(spark, VERSION_BATCHES[idx], SALES_ORDERS), batch_id, status)
    # Replaying an applied batch changes nothing.
    merge_order_versions(table, _rows(spark, VERSION_BATCHES[order[1]], SALES_ORDERS), 1, status)
    got = sorted(tuple(r) for r in table.rows().collect())
    assert got == _latest_brute_force(VERSION_BATCHES)
    counts = {r.ordermonth: (r.orders, r.shipped_orders, r.unshipped_orders) for r in monthly_status_counts(status).collect()}
    assert counts == {"2023-01": (1, 1, 0), "2023-02": (1, 0, 1), "2023-03": (1, 0, 1)}
    # A compacted table holds the same rows and takes the next batch.
    compact = table.compact(f"{location}/compact")
    assert compact.history().count() == 3 and compact.last_batch() == 2
    merge_order_versions(compact, _rows(spark, [_v(9, "2023-05-01 10:00")], SALES_ORDERS), 3)
    assert sorted(r.order_id for r in compact.rows().collect()) == [1, 2, 3, 9]


def _book(spark):
    """An order book in three batches, some lines before their order."""
    t = fixture_tables(spark)
    versions, lines = t.sales_orders.collect(), t.order_details.collect()
    parts = [((1, 2), (2, 3)), ((3, 4, 5), (1, 4)), ((6,), (5,))]
    pick = lambda rows, ids, schema: _rows(spark, [tuple(r) for r in rows if r.order_id in ids], schema)
    return t, [(pick(versions, v, SALES_ORDERS), pick(lines, x, ORDER_DETAILS)) for v, x in parts]


@pytest.mark.parametrize("stopped", ["/orders", "/lines", "/fact"])
def test_incremental_fact_survives_a_stop_while_writing(spark, monkeypatch, stopped):
    t, batches = _book(spark)
    location = tempfile.mkdtemp(prefix="orderlens-incremental-")
    IncrementalFact(spark, location, t, buckets=4).apply(0, *batches[0])
    with monkeypatch.context() as patch:
        _stop_before_commit(patch, stopped)
        with pytest.raises(Stop):
            IncrementalFact(spark, location, t, buckets=4).apply(1, *batches[1])
    restarted = IncrementalFact(spark, location, t, buckets=4)
    for batch_id, batch in enumerate(batches):
        restarted.apply(batch_id, *batch)
    restarted.apply(1, *batches[1])
    assert compare_rows(restarted.fact().collect(), fact_plan.sales_fact(t).collect()) == []


def test_a_batch_writes_only_the_rows_of_its_orders(spark):
    t, batches = _book(spark)
    location = tempfile.mkdtemp(prefix="orderlens-incremental-")
    fact = IncrementalFact(spark, location, t, buckets=1)
    for batch_id, batch in enumerate(batches):
        fact.apply(batch_id, *batch)
    before = _files(location)
    one = _rows(spark, [_v(2, "2030-01-01 10:00", city="Rome")], SALES_ORDERS)
    fact.apply(3, one, _rows(spark, [], ORDER_DETAILS))
    after = _files(location)
    assert {k: after.get(k) for k in before} == before
    assert {r.order_id for r in fact.fact_table.batch(3).collect()} == {2}
    assert {r.shipped_city for r in fact.fact().where("order_id = 2").collect()} == {"Rome"}


def test_orders_by_day_equal_the_newest_versions_and_leave_other_days_alone(spark, monkeypatch):
    rng = random.Random(2)
    location = tempfile.mkdtemp(prefix="orderlens-days-")
    day = lambda: date(2023, 1, rng.randint(1, 9))
    made = [_v(rng.randint(1, 12), f"2023-02-{rng.randint(10, 28)} {rng.randint(10, 23)}:{i:02}", order_day=day()) for i in range(40)]
    batches = [made[:15] + made[:3], made[15:30], made[30:] + made[5:9]]
    table, seen = OrdersByDay(spark, location, buckets=3), []
    for batch_id, batch in enumerate(batches):
        old = {r[0]: r for r in _latest_brute_force([seen])}
        seen += batch
        if batch_id == 1:
            with monkeypatch.context() as patch:
                _stop_before_commit(patch, "/lookup")
                with pytest.raises(Stop):
                    table.apply(batch_id, _rows(spark, batch, SALES_ORDERS))
            table = OrdersByDay(spark, location, buckets=3)
        table.apply(batch_id, _rows(spark, batch, SALES_ORDERS))
        table.apply(0, _rows(spark, batches[0], SALES_ORDERS))
        now = {r[0]: r for r in _latest_brute_force([seen])}
        assert sorted(tuple(r) for r in table.orders().collect()) == sorted(now.values())
        assert {(r.order_id, r.order_date) for r in table.lookup.rows().collect()} == {(k, r[3]) for k, r in now.items()}
        changed = [k for k in now if old.get(k) != now[k]]
        assert {r.order_date for r in table.days.batch(batch_id).collect()} == {r[k][3] for r in (old, now) for k in changed if k in r}


def test_publishing_twice_gives_the_same_rows(spark):
    root = tempfile.mkdtemp(prefix="orderlens-publish-")
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    publish(df, "twice", root)
    again = publish(df, "twice", root)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert read_published(spark, "twice").count() == 2
    assert spark.table("twice").count() == 2


def test_reading_a_change_table_does_not_sort_its_rows(spark):
    history = spark.createDataFrame([(1, "old", 0), (1, "new", 1), (1, "also new", 1), (2, "only", 0)], "k long, v string, batch long")
    present = newest_batch("k")(history)
    assert sorted((r.k, r.v) for r in present.collect()) == [(1, "also new"), (1, "new"), (2, "only")]
    assert "Window" not in present._jdf.queryExecution().executedPlan().toString()
