"""Spells of bad air reported from a stream of landed records. All records are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

from smogcell.streaming import spells
from test_upkeep import AIR, _air

START = datetime(2026, 3, 1)


def _record(run_day, hour, value):
    """A reading ``hour`` hours after the start, landed by the run of a day."""
    run = f"{START + timedelta(days=run_day):%Y%m%dT%H%M%S}"
    return (run, *AIR[1:5], float(value), AIR[6], (f"{START + timedelta(hours=hour):%Y-%m-%dT%H:%M:%SZ}", None), AIR[8])


def _reported(spark, root):
    return sorted((int((r.first_hour - START).total_seconds() // 3600), r.hours) for r in spells.reported_spells(spark, root).collect())


def test_spells_are_reported_once_when_they_end(spark, scratch):
    root = f"{scratch}/spells"
    assert _reported(spark, root) == []
    batches = [
        [_record(1, h, 90) for h in (3, 4, 5)] + [_record(1, 9, 90), _record(1, 10, 5)],
        [_record(4, 6, 90), ("no stamp", *_record(4, 7, 5)[1:])],  # a late hour prolongs the first spell
        [_record(8, h, 90) for h in range(170, 180)],  # hours 3 to 6 and 9 can no longer change
        [_record(9, 7, 90), _record(9, 180, 90)],  # too late even for its own run: it would have joined both spells
        [_record(20, 470, 5)],
    ]
    expected = [[], [], [(3, 4), (9, 1)], [(3, 4), (9, 1)], [(3, 4), (9, 1), (170, 11)]]
    for number, (batch, found) in enumerate(zip(batches, expected, strict=True)):
        for _ in range(2):  # a batch that runs again after a stop
            spells.report_batch(spark, _air(spark, *batch), root, number)
        assert _reported(spark, root) == found
    late = spells.late_records(spark, root, _air(spark).schema).collect()
    assert [r.run_ts for r in late] == ["20260310T000000"]


def test_a_first_batch_without_run_stamps_reports_nothing(spark, scratch):
    spells.report_batch(spark, _air(spark, ("?", *_record(1, 3, 90)[1:])), f"{scratch}/unstamped", 0)
    assert _reported(spark, f"{scratch}/unstamped") == []


def test_a_batch_is_read_once_for_late_records_and_once_for_hours(spark, scratch):
    rows = _air(spark, *[_record(1, h, 90) for h in range(5)])
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    spells.report_batch(spark, spark.createDataFrame(rows.rdd.map(counted), rows.schema), f"{scratch}/passes", 0)
    assert read.value == 2 * 5
