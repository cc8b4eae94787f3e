"""Streaming demand fact and invoice merging: restarts, re-runs and late rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from wareplan.plans.facts import demand_fact, invoicing_fact
from wareplan.sources.schemas import SUPPLY_PLAN
from wareplan.streaming import merge
from wareplan.streaming.demand import apply_files, commits, start_demand_stream, write_fact
from wareplan.streaming.files import SOURCE_FILE, unseen

from . import builders as b
from .builders import week

T = [dt.datetime(2026, 3, d, 2, 15) for d in (2, 9, 16)]


def plan_rows(snapshot, n, base=0):
    return [{"snapshot": snapshot, "item": f"i{(base + k) % 4}", "site": ["17", " 1", "42"][k % 3],
             "week": week(k % 5), "qty": float(k + 1)} for k in range(n)]


def land(spark, folder, name, rows):
    b.supply(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_restart_late_rows_and_newer_load(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, state, ckpt = (os.path.join(work, p) for p in ("landing", "state", "ckpt"))
    items = b.items(spark, [{"item": f"i{k}", "sellable": "Y", "division": "UPH"} for k in range(4)])
    prices = b.prices(spark, [{"item": "i1", "price": 2.5, "currency": "USD"}])
    batches = [plan_rows(T[1], 9), plan_rows(T[1], 6, 3) + plan_rows(T[0], 4),  # older load arrives late
               plan_rows(T[2], 5, 1), plan_rows(T[0], 3)]
    os.makedirs(landing)
    for i, rows in enumerate(batches[:2]):
        land(spark, landing, f"b{i}", rows)
    start_demand_stream(spark, landing + "/*", items, prices, state, ckpt).awaitTermination()
    mid = {tuple(r) for r in write_fact(spark, state, os.path.join(work, "f1")).collect()}
    seen = [r for batch in batches[:2] for r in batch]
    assert mid == {tuple(r) for r in demand_fact(b.supply(spark, seen), items, prices).collect()}
    for i, rows in enumerate(batches[2:], start=2):
        land(spark, landing, f"b{i}", rows)
    start_demand_stream(spark, landing + "/*", items, prices, state, ckpt).awaitTermination()
    final = {tuple(r) for r in write_fact(spark, state, os.path.join(work, "f2")).collect()}
    everything = [r for batch in batches for r in batch]
    assert final == {tuple(r) for r in demand_fact(b.supply(spark, everything), items, prices).collect()}
    assert final != mid


def invoice_rows(n, offset=0):
    return [{"invoice_no": offset + k, "invoice_date": dt.datetime(2026, 3, 1 + k % 20, 8 + k % 9),
             "fiscal_week": week(-(k % 3)), "warehouse": ["17", "1  ", "ECR"][k % 3],
             "other_total_invoice": None if k % 7 == 0 else 10.0 * k,
             "express_qty_shipped": float(k % 4) if k % 5 else None} for k in range(n)]


def test_merge_is_idempotent_and_resumes(spark):
    store = tempfile.mkdtemp(prefix="store-")
    batches = {"b1": invoice_rows(30), "b2": invoice_rows(25, 100), "b3": invoice_rows(5, 200)[:3] * 2}
    frames = {k: b.invoices(spark, v) for k, v in batches.items()}
    assert merge.merge_batch(spark, store, frames["b2"], "b2")
    # A stopped run left half of b1's version behind without committing it.
    invoicing_fact(frames["b1"]).limit(2).write.parquet(merge._version_path(store, "b1", "stopped"))
    assert merge.merge_batch(spark, store, frames["b1"], "b1")
    assert not merge.merge_batch(spark, store, frames["b2"], "b2")
    assert merge.merge_batch(spark, store, frames["b3"], "b3")
    got = sorted(tuple(r) for r in merge.read_fact(spark, store).collect())
    everything = b.invoices(spark, [r for rows in batches.values() for r in rows])
    assert got == sorted(tuple(r) for r in invoicing_fact(everything).collect())
    assert merge.commit_log(spark, store).count() == 3


def test_merge_stream_matches_batch_fact(spark):
    work = tempfile.mkdtemp(prefix="merge-stream-")
    landing = os.path.join(work, "landing")
    for i, rows in enumerate([invoice_rows(12), invoice_rows(9, 50), invoice_rows(4, 90)]):
        b.invoices(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    store = os.path.join(work, "store")
    merge.merge_stream(spark, landing + "/*", store, os.path.join(work, "ckpt")).awaitTermination()
    got = sorted(tuple(r) for r in merge.read_fact(spark, store).collect())
    everything = b.invoices(spark, invoice_rows(12) + invoice_rows(9, 50) + invoice_rows(4, 90))
    assert got == sorted(tuple(r) for r in invoicing_fact(everything).collect())


def test_new_checkpoint_neither_repeats_nor_skips(spark):
    work = tempfile.mkdtemp(prefix="merge-restart-")
    landing, store = os.path.join(work, "landing"), os.path.join(work, "store")
    for i, rows in enumerate([invoice_rows(6), invoice_rows(5, 50)]):
        b.invoices(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
        merge.merge_stream(spark, landing + "/*", store, os.path.join(work, f"ckpt{i}")).awaitTermination()
    got = sorted(tuple(r) for r in merge.read_fact(spark, store).collect())
    everything = b.invoices(spark, invoice_rows(6) + invoice_rows(5, 50))
    assert got == sorted(tuple(r) for r in invoicing_fact(everything).collect())


def test_replayed_and_stopped_batches_leave_the_fact_unchanged(spark):
    from wareplan.streaming.demand import apply_batch, batch_partials, current_fact, write_partials
    state = tempfile.mkdtemp(prefix="state-")
    items = b.items(spark, [{"item": f"i{k}", "sellable": "Y", "division": "DOM_CG"} for k in range(4)])
    prices = b.prices(spark, [{"item": "i2", "price": 4.0, "currency": "USD"}])
    batch = b.supply(spark, plan_rows(T[1], 8))
    apply_batch(spark, batch, 0, items, prices, state)
    first = sorted(tuple(r) for r in current_fact(spark, state).collect())
    apply_batch(spark, batch, 0, items, prices, state)
    # A run stopped after writing its sums but before committing them.
    write_partials(batch_partials(batch, items, prices), state, 1, "astopped")
    assert sorted(tuple(r) for r in current_fact(spark, state).collect()) == first
    assert first == sorted(tuple(r) for r in demand_fact(batch, items, prices).collect())


def test_merge_rewrites_only_the_months_a_batch_touches(spark):
    store = tempfile.mkdtemp(prefix="store-")

    def rows(day: dt.datetime, n: int, offset: int):
        return [{"invoice_no": offset + k, "invoice_date": day, "fiscal_week": week(0), "warehouse": "17",
                 "other_total_invoice": 5.0, "other_qty_shipped": 1.0} for k in range(n)]

    jan, mar = dt.datetime(2026, 1, 10, 9), dt.datetime(2026, 3, 12, 9)
    first, second = rows(jan, 3, 0) + rows(mar, 2, 10), rows(mar, 4, 20)
    assert merge.merge_batch(spark, store, b.invoices(spark, first), "first")
    assert merge.merge_batch(spark, store, b.invoices(spark, second), "second")
    log = merge._committed(spark, store)
    assert [list(e["months"]) for e in log] == [["2026-01", "2026-03"], ["2026-03"]]
    paths = merge._month_paths(log)
    assert paths == [f"{log[0]['version']}/month=2026-01", f"{log[1]['version']}/month=2026-03"]
    got = sorted(tuple(r) for r in merge.read_fact(spark, store).collect())
    assert got == sorted(tuple(r) for r in invoicing_fact(b.invoices(spark, first + second)).collect())


def test_files_are_named_and_their_newest_load_found_in_one_pass(spark):
    batch = b.supply(spark, plan_rows(T[1], 3) + plan_rows(T[0], 2) + plan_rows(None, 1)).withColumn(
        SOURCE_FILE, F.when(F.col("snapshot").isNull(), "c").when(F.col("snapshot") == T[1], "b").otherwise("a"))
    read = spark.sparkContext.accumulator(0)
    passed = spark.createDataFrame(batch.rdd.map(lambda row: (read.add(1), row)[1]), batch.schema)
    log = spark.createDataFrame([(["a", "x"],), (["a"],), (None,)], "files array<string>")
    rows, files = unseen(passed, log, F.max("snapshot"))
    assert files == {"b": T[1], "c": None} and read.value == 6
    assert rows.columns == SUPPLY_PLAN.names and rows.count() == 4
    rows, files = unseen(batch, log.limit(0))
    assert files == {"a": 2, "b": 3, "c": 1} and rows.count() == 6


def test_stream_reads_each_plan_row_twice(spark):
    state = tempfile.mkdtemp(prefix="state-")
    items, prices = b.items(spark, [{"item": "i0", "sellable": "Y", "division": "UPH"}]), b.prices(spark, [])
    batch = b.supply(spark, plan_rows(T[1], 8)).withColumn(SOURCE_FILE, F.lit("a"))
    read = spark.sparkContext.accumulator(0)
    passed = spark.createDataFrame(batch.rdd.map(lambda row: (read.add(1), row)[1]), batch.schema)
    apply_files(spark, passed, items, prices, state, broadcast=True)
    assert read.value == 16  # for the files and their loads, then for the sums
    apply_files(spark, batch, items, prices, state, broadcast=True)
    assert [tuple(r) for r in commits(spark, state).select("batch_id", "max_snapshot", "files").collect()] == [(0, T[1], ["a"])]
