"""The daily run against a full rebuild. All rows are made up for the tests or come from the small tables."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payguard.catalog import read_table
from payguard.dated_tables import DatedTables
from payguard.operators import gold
from payguard.plans import daily


def content(tables, name, schema):
    return sorted(map(str, tables.read(name, schema).collect()))


def schemas(spark, tables):
    """The schema of every table, from its files."""
    found = {row.name: row.run for row in tables.manifest() if row.name}
    return {
        name: T.StructType([f for f in spark.read.parquet(f"{tables.folder}/{name}/run={run}").schema])
        for name, run in found.items()
    }


@pytest.fixture(scope="module")
def runs(spark, small):
    """Tables after two runs and the second one's answer, and tables after one run over everything."""
    stepwise = DatedTables.create(spark, tempfile.mkdtemp(prefix="run-"))
    daily.take_in(spark, small, stepwise, until="2025-11-01T00:00:00Z")
    schema = schemas(spark, stepwise)
    before = {name: stepwise.read(name, schema[name]) for name in schema}
    changed = daily.take_in(spark, small, stepwise)
    whole = DatedTables.create(spark, tempfile.mkdtemp(prefix="run-"))
    daily.take_in(spark, small, whole)
    return stepwise, whole, changed, before, schema


def test_daily_runs_equal_a_full_rebuild(runs):
    stepwise, whole, _, _, schema = runs
    for name in schema:
        rows = content(stepwise, name, schema[name])
        assert rows and rows == content(whole, name, schema[name]), name


def test_changed_figures_are_reported(spark, runs):
    stepwise, _, changed, before, schema = runs
    keys = ("report_date", "location_country", "currency")
    old = {tuple(r[k] for k in keys): r for r in before["report"].collect()}
    new = {tuple(r[k] for k in keys): r for r in stepwise.read("report", schema["report"]).collect()}
    want = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a is None or b is None or a != b:
            want[key] = (b.txn_count if b else 0, b.total_amount if b else 0, a.txn_count if a else 0, a.total_amount if a else 0)
    rows = changed.collect()
    assert {tuple(r[k] for k in keys): (r.txn_count, r.total_amount, r.old_txn_count, r.old_total_amount) for r in rows} == want
    assert len(rows) == len(want) > 0
    ids = stepwise.read("silver", schema["silver"]).select("transaction_id").exceptAll(before["silver"].select("transaction_id"))
    assert sum(r.txn_count - r.old_txn_count for r in rows) == ids.count()


def test_only_touched_dates_are_rewritten(runs):
    stepwise, _, _, before, _ = runs
    first = {(r.name, r.day): r.run for r in stepwise.spark.read.parquet(f"{stepwise.folder}/manifest").where("version = 1").collect()}
    now = {(r.name, r.day): r.run for r in stepwise.manifest()}
    early = [k for k in first if k[0] == "silver" and k[1] < "2025-10-01"]
    assert len(early) > 100 and all(now[k] == first[k] for k in early)
    assert any(k not in first for k in now if k[0] == "silver")


def test_a_run_without_new_messages_changes_nothing(spark, small, runs):
    stepwise = runs[0]
    version = stepwise.manifest()[0].version
    assert daily.take_in(spark, small, stepwise).count() == 0
    assert stepwise.manifest()[0].version == version


def test_risk_scores_match_the_whole_table(spark, runs):
    stepwise, _, _, _, schema = runs
    scored = daily.scored_silver(stepwise.read("silver", schema["silver"]))
    want = gold.customer_risk_scores(scored)
    got = stepwise.read("risk", schema["risk"]).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()
    assert got.agg(F.max("txn_count_30d")).first()[0] > 1


def test_replayed_quarantine_equals_a_full_rebuild(spark, small, runs):
    _, whole, _, _, schema = runs
    tables = DatedTables.create(spark, tempfile.mkdtemp(prefix="run-"))
    known = read_table(spark, small, "accounts").where("account_id < 'ACC00000010'")
    daily.take_in(spark, small, tables, accounts=known)
    before = tables.read("silver", schema["silver"]).select("transaction_id")
    new = daily.replay_quarantine(spark, small, tables).select("transaction_id")
    after = tables.read("silver", schema["silver"]).select("transaction_id")
    assert new.count() > 0 and sorted(new.collect()) == sorted(after.exceptAll(before).collect())
    for name in ("silver", "quarantine", "report", "risk"):
        assert content(tables, name, schema[name]) == content(whole, name, schema[name]), name
    assert daily.replay_quarantine(spark, small, tables).count() == 0
