"""Upkeep of saved facts: same rows, no superseded files, and readers and reruns that it does not disturb."""

from __future__ import annotations

import pytest

from stardw.plans import upkeep
from stardw.plans.facts import FACTS
from stardw.plans.warehouse import Bank
from stardw.session import new_location
from stardw.sources import tables
from stardw.sources.tables import read_table
from stardw.sources.upkeep import day_folders, drop_superseded, merge_small_files


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["fact_deposit", "fact_transfer"])
def test_upkeep_keeps_rows_and_drops_what_they_do_not_need(spark, odd, name, monkeypatch):
    bank, path, schema = Bank(spark, odd), new_location(spark, "test", name), FACTS[name].schema
    upkeep.load_in_steps(bank, name, path)
    full = rows(bank.fact(name))
    assert rows(read_table(spark, path, schema)) == full
    assert any(not f.current for f in day_folders(spark, path))

    with monkeypatch.context() as m:  # written by an earlier process: reported, not removed
        m.setattr(tables, "_made_here", set())
        assert len(drop_superseded(spark, path)) == sum(not f.current for f in day_folders(spark, path))

    merge_small_files(spark, path, schema)  # a stop here loses nothing
    assert rows(read_table(spark, path, schema)) == full
    _, seen, stored, before, after = upkeep.keep_up(spark, name, path)
    assert seen == stored == len(full) and after < before
    assert rows(read_table(spark, path, schema)) == full
    assert all(f.current and f.files == 1 for f in day_folders(spark, path))
    assert upkeep.keep_up(spark, name, path) == (name, seen, stored, after, after)


def test_a_reader_that_starts_during_upkeep_sees_every_row_once(spark, monkeypatch):
    frame = spark.sql("SELECT CAST(id AS STRING) AS event_id, DATE'2025-07-01' AS date_sk FROM range(9)")
    path = new_location(spark, "test", "reader")
    for _ in range(3):
        tables.upsert_partitions(spark, path, frame, "event_id", frame.schema)
    marker, calls = tables._rewritten, []

    def replaced_after_reading(*args):
        state = marker(*args)
        if not calls:
            calls.append(1)
            tables.merge_days(spark, path, ["2025-07-01"], frame.schema, "date_sk")
            drop_superseded(spark, path)
        return state

    monkeypatch.setattr(tables, "_rewritten", replaced_after_reading)
    assert rows(read_table(spark, path, frame.schema)) == rows(frame)
