"""Runs that arrive in parts, are replayed, or break a rule (all rows made up for these tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfwatch.plans import ingest
from shelfwatch.schemas import BOOK_SNAPSHOTS
from shelfwatch.session import scratch_path

MORNING, EVENING = dt.datetime(2025, 3, 1, 6), dt.datetime(2025, 3, 1, 18)


def feed(spark, *rows):
    """Rows of (observed_at, seq, title, price)."""
    named = [dict(zip(["observed_at", "seq", "title", "price"], r, strict=True)) for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in BOOK_SNAPSHOTS.fields) for r in named], BOOK_SNAPSHOTS)


def titles(spark, store):
    return sorted(r.title for r in ingest.read_history(spark, store).collect())


def test_a_run_split_over_two_batches_keeps_all_rows(spark):
    store = scratch_path(spark, "store")
    parts = [feed(spark, (MORNING, 1, "A", 1.0), (MORNING, 2, "B", 2.0)), feed(spark, (MORNING, 3, "C", 3.0))]
    for batch_id, part in [(0, parts[0]), (1, parts[1]), (1, parts[1])]:
        ingest.fold_runs(spark, ingest.land_runs(spark, part, batch_id, store), store)
    assert titles(spark, store) == ["A", "B", "C"]


def test_a_run_replayed_as_invalid_leaves_no_rows(spark):
    store = scratch_path(spark, "store")
    ingest.fold_runs(spark, feed(spark, (MORNING, 1, "A", 1.0)), store)
    ingest.fold_runs(spark, feed(spark, (MORNING, 1, "A", None)), store)
    assert titles(spark, store) == []
    ingest.fold_runs(spark, feed(spark, (EVENING, 1, "B", 1.0)), store)
    assert titles(spark, store) == ["B"]


def test_rejected_runs_of_one_day_all_stay_in_quarantine(spark):
    store = scratch_path(spark, "store")
    for stamp in (MORNING, EVENING, EVENING):
        ingest.fold_runs(spark, feed(spark, (stamp, 1, "A", None)), store)
    assert sorted(r.observed_at for r in ingest.read_quarantine(spark, store).collect()) == [MORNING, EVENING]


#: Each run's rows (seq, title, price) as they landed at first, and as they land again.
REPLAYS = {
    "valid to invalid": ([(1, "A", 1.0), (2, "B", 2.0)], [(1, "A", None), (2, "B", 2.0)]),
    "invalid to valid": ([(1, "A", None), (2, "C", 2.0)], [(1, "A", 4.0), (2, "C", 2.0)]),
    "a title leaves": ([(1, "A", 1.0), (2, "Only here", 2.0)], [(1, "D", 1.0)]),
    "a title moves": ([(1, "A", 1.0), (2, "B", 2.0)], [(3, "A", 1.0), (1, "B", 2.5)]),
    "unchanged": ([(1, "A", 1.0)], [(1, "A", 1.0)]),
}


def tables(spark, store):
    return [sorted(map(tuple, read(spark, store).collect()), key=repr) for read in (ingest.read_products, ingest.read_history, ingest.read_quarantine)]


def test_replayed_runs_leave_the_store_of_a_fresh_ingest(spark):
    """The cases share no title and no run; two days pass between their first runs."""
    first, later, again = [], [], []
    for i, (case, (old, new)) in enumerate(REPLAYS.items()):
        stamp = MORNING + dt.timedelta(days=2 * i)
        first += [(stamp, seq, f"{case} {title}", price) for seq, title, price in old]
        again += [(stamp, seq, f"{case} {title}", price) for seq, title, price in new]
        later += [(stamp + dt.timedelta(hours=12), 1, f"{case} A", 1.5), (stamp + dt.timedelta(days=1), 1, f"{case} B", 3.0)]
    first, later, again = (feed(spark, *rows).withColumn("link", F.concat_ws("/", "seq", F.lit(name))) for rows, name in ((first, "old"), (later, "later"), (again, "new")))
    replayed, fresh = scratch_path(spark, "store"), scratch_path(spark, "store")
    for batch in (first, later, again):
        ingest.fold_runs(spark, batch, replayed)
    ingest.fold_runs(spark, later.unionByName(again), fresh)
    assert tables(spark, replayed) == tables(spark, fresh)


def test_folding_a_run_leaves_the_files_of_other_runs_alone(spark):
    store = scratch_path(spark, "store")
    ingest.fold_runs(spark, feed(spark, (MORNING, 1, "A", 1.0), (EVENING, 1, "A", 2.0)), store)

    def files(stamp):
        rows = ingest.read_history(spark, store).where(F.col("observed_at") == stamp)
        return {r[0] for r in rows.select(F.input_file_name()).collect()}

    before = files(MORNING), files(EVENING)
    ingest.fold_runs(spark, feed(spark, (EVENING, 1, "A", 3.0)), store)
    assert files(MORNING) == before[0] and files(EVENING).isdisjoint(before[1])
    assert sorted(r.price for r in ingest.read_history(spark, store).collect()) == [1.0, 3.0]
