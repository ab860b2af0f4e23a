"""Streaming and incremental flows end equal to the batch flows, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerline.operators import cleaning, journal, overrides, rules, second_tier
from ledgerline.plans.books import BookRun
from ledgerline.plans.refresh import LedgerReports
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import load_inputs
from ledgerline.streaming import batch_table
from ledgerline.streaming import lines as lines_stream
from ledgerline.streaming.batch_table import BatchTable


def _write_parts(spark, bank_lines, folder, parts):
    """Split the feed into `parts` files by line_id, plus a file re-delivering some lines."""
    for i in range(parts):
        part = bank_lines.filter(F.pmod(F.xxhash64("line_id"), F.lit(parts)) == i)
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    redelivered = bank_lines.filter(F.pmod(F.xxhash64("line_id"), F.lit(7)) == 0)
    redelivered.coalesce(1).write.parquet(f"{folder}/again")
    return [f"{folder}/part{i}" for i in range(parts)] + [f"{folder}/again"]


def _stage(spark, sources, target, names):
    """Make the stream source folder hold the files of the named parts."""
    os.makedirs(target, exist_ok=True)
    for name in names:
        src = sources[name]
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                dst = os.path.join(target, f"{os.path.basename(src)}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(src, f), dst)


def test_streams_across_restart_equal_batch(spark, small_dir, scratch_dir):
    run = BookRun.open(spark, small_dir, "stream_test")
    sources = {os.path.basename(p): p for p in _write_parts(spark, run.inputs.bank_lines, f"{scratch_dir}/parts", 3)}
    feed = f"{scratch_dir}/feed"
    out, sums, counts = (f"{scratch_dir}/{name}" for name in ("out", "sums", "counts"))

    def run_all():
        lines = lines_stream.read_line_stream(spark, feed)
        books = (run.inputs.ledgers, run.keywords, run.merchants, run.chart)
        lines_stream.start_categorize_lines(lines, *books, out).awaitTermination()
        lines_stream.start_trial_balance(lines, *books, sums).awaitTermination()
        lines_stream.start_import_quality(lines, run.inputs.ledgers, counts).awaitTermination()

    _stage(spark, sources, feed, ["again", "part0"])
    run_all()
    _stage(spark, sources, feed, ["part1", "part2"])
    run_all()
    run_all()  # a rerun with no new files changes nothing

    kept = lines_stream.read_categorized_output(spark, out).select(*rules.CATEGORIZED_COLUMNS)
    assert not oracle.diff(oracle.rows_of_spark(run.resolved), oracle.rows_of_spark(kept))
    rejected = lines_stream.read_categorized_output(spark, out, lines_stream.REJECTED).select(
        "line_id", "ledger_id", "missing_date", "missing_description", "missing_amount")
    assert not oracle.diff(oracle.rows_of_spark(run.quarantine), oracle.rows_of_spark(rejected))
    batch_tb = journal.trial_balance(run.second_tier_journal())
    assert not oracle.diff(oracle.rows_of_spark(batch_tb),
                           oracle.rows_of_spark(lines_stream.current_trial_balance(spark, sums)))
    assert not oracle.diff(oracle.rows_of_spark(run.quality),
                           oracle.rows_of_spark(lines_stream.current_import_quality(spark, counts)))


@pytest.mark.parametrize("table", ["categorized", "quality", "sums"])
def test_a_backlog_of_small_files_is_one_micro_batch(spark, small_dir, scratch_dir, table):
    run = BookRun.open(spark, small_dir, "backlog_test")
    feed, out = f"{scratch_dir}/feed", f"{scratch_dir}/out"
    run.inputs.bank_lines.repartition(5).write.parquet(feed)
    lines, books = lines_stream.read_line_stream(spark, feed), (run.inputs.ledgers, run.keywords, run.merchants, run.chart)
    if table == "categorized":
        lines_stream.start_categorize_lines(lines, *books, out).awaitTermination()
        expected, found = run.resolved, lines_stream.read_categorized_output(spark, out).select(*rules.CATEGORIZED_COLUMNS)
    elif table == "quality":
        lines_stream.start_import_quality(lines, run.inputs.ledgers, out).awaitTermination()
        expected, found = run.quality, lines_stream.current_import_quality(spark, out)
    else:
        lines_stream.start_trial_balance(lines, *books, out).awaitTermination()
        expected, found = journal.trial_balance(run.second_tier_journal()), lines_stream.current_trial_balance(spark, out)
    assert len(os.listdir(f"{out}/{table}")) == 1
    assert not oracle.diff(oracle.rows_of_spark(expected), oracle.rows_of_spark(found))


@pytest.mark.parametrize("table", ["quality", "sums"])
def test_totals_read_each_line_once(spark, small_dir, scratch_dir, table):
    run = BookRun.open(spark, small_dir, "read_once_test")
    run.inputs.bank_lines.write.parquet(f"{scratch_dir}/feed")
    lines = lines_stream.read_line_stream(spark, f"{scratch_dir}/feed")
    if table == "quality":
        query = lines_stream.start_import_quality(lines, run.inputs.ledgers, f"{scratch_dir}/out")
    else:
        query = lines_stream.start_trial_balance(lines, run.inputs.ledgers, run.keywords, run.merchants, run.chart,
                                                 f"{scratch_dir}/out")
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == run.inputs.bank_lines.count()


def _stored(spark, root):
    return BatchTable(spark, root, "key long, n long", ("key",),
                      merge=lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")))


def test_batch_tables_merge_and_survive_repeats(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "MERGED_TOGETHER", 2)
    root = f"{scratch_dir}/table"
    for batch in range(7):
        rows = spark.createDataFrame([(batch % 2, batch)], "key long, n long")
        if batch == 3:  # an attempt that stopped before its end leaves a folder without a marker
            os.makedirs(f"{root}/batches={3:012d}-{4:012d}-stopped")
        _stored(spark, root).add(batch, rows if batch != 4 else rows.where("false"))
        _stored(spark, root).add(batch, rows)  # a repeated batch changes nothing
    table = _stored(spark, root)
    totals = {r["key"]: r["total"] for r in table.read().groupBy("key").agg(F.sum("n").alias("total")).collect()}
    assert totals == {0: 0 + 2 + 6, 1: 1 + 3 + 5}
    assert len(table._folders(0, None)) == 3  # batches 0 to 3, 4 and 5, and 6
    assert table.read(5, 6).collect()[0]["n"] == 5
    with pytest.raises(ValueError):
        table.read(0, 9)


def test_repeated_lines_are_known_by_their_stored_ids(spark, small_dir, scratch_dir):
    lines = load_inputs(spark, small_dir).bank_lines
    seen = lines_stream.SeenLines(spark, scratch_dir)
    far = lines.withColumn("line_id", F.col("line_id") - 10 ** 12)  # ids of another share, below zero
    none = lines.limit(2).withColumn("line_id", F.lit(None).cast("long"))
    count = lines.select("line_id").distinct().count()
    assert seen.new_lines(lines.unionByName(lines), 0).count() == count
    again = lines.unionByName(far)
    assert seen.new_lines(again, 1).count() == count
    assert seen.new_lines(again, 1).count() == count  # the batch repeated after a stop
    assert seen.new_lines(again, 2).count() == 0
    assert seen.new_lines(none.limit(1), 3).count() == 1 and seen.new_lines(none.limit(1), 4).count() == 0


def test_refresh_in_steps_equals_full_close(spark, small_dir, scratch_dir):
    inp = load_inputs(spark, small_dir)
    run = BookRun.open(spark, small_dir, "refresh_test")
    reports_store = LedgerReports(spark, f"{scratch_dir}/reports")
    half = F.pmod(F.xxhash64("line_id"), F.lit(2)) == 0
    some_corr = F.pmod(F.col("correction_id"), F.lit(3)) == 0
    args = (run.keywords, run.merchants, run.chart)
    reports_store.refresh(inp.bank_lines.filter(half), inp.ledgers, inp.corrections.filter(some_corr), *args)
    first_runs = len(os.listdir(f"{scratch_dir}/reports/trial_balance"))
    reports_store.refresh(inp.bank_lines, inp.ledgers, inp.corrections, *args)
    tb = reports_store.refresh(inp.bank_lines, inp.ledgers, inp.corrections, *args)
    assert len(os.listdir(f"{scratch_dir}/reports/trial_balance")) == first_runs + 1
    assert not oracle.diff(oracle.rows_of_spark(run.trial_balance), oracle.rows_of_spark(tb))


def test_apply_overrides_rerun_changes_nothing(spark, small_dir):
    run = BookRun.open(spark, small_dir, "override_test")
    again = overrides.apply_overrides(run.final, run.inputs.corrections, run.chart)
    assert not oracle.diff(oracle.rows_of_spark(run.final), oracle.rows_of_spark(again))
    resolved_again = second_tier.resolve_pending(run.resolved, run.merchants, run.chart)
    assert not oracle.diff(oracle.rows_of_spark(run.resolved), oracle.rows_of_spark(resolved_again))


def test_store_refuses_to_overwrite(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.save(spark.range(3), "t")
    try:
        store.save(spark.range(3), "t")
        raised = False
    except Exception:
        raised = True
    assert raised and store.read("t").count() == 3


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    inp = load_inputs(spark, small_dir)
    run = BookRun.open(spark, small_dir, "partition_test")
    shuffled = inp.bank_lines.repartition(7)
    clean = cleaning.kept_lines(cleaning.cleaned_distinct_lines(shuffled, inp.ledgers))
    assert not oracle.diff(oracle.rows_of_spark(run.clean), oracle.rows_of_spark(clean))


def test_line_store_ingests_each_line_once(spark, small_dir, scratch_dir):
    from ledgerline.plans.ingest import LineStore
    inp = load_inputs(spark, small_dir)
    run = BookRun.open(spark, small_dir, "line_store_test")
    target = LineStore(TableStore(spark, f"{scratch_dir}/lines"))
    half = F.pmod(F.xxhash64("line_id"), F.lit(2)) == 0
    first = target.ingest(inp.bank_lines.filter(half), inp.ledgers).count()
    second = target.ingest(inp.bank_lines, inp.ledgers).count()
    assert target.ingest(inp.bank_lines, inp.ledgers).count() == 0
    assert first + second == run.clean.count()
    assert not oracle.diff(oracle.rows_of_spark(run.clean), oracle.rows_of_spark(target.clean_lines()))
    assert not oracle.diff(oracle.rows_of_spark(run.quarantine), oracle.rows_of_spark(target.quarantine()))
    assert not oracle.diff(oracle.rows_of_spark(run.quality), oracle.rows_of_spark(target.quality()))
