"""File-stream jobs on small text files written here (made-up lines)."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from datetime import datetime

from scalelab.streaming.jobs import (
    HOUR_KEY,
    HOUR_VALUES,
    latest_counts,
    latest_sessions,
    snapshot_counts,
    start_owner_sessions,
    start_station_hours,
    start_word_counts,
)

BATCHES = [
    ["to be or not", "to be"],
    ["be quick", "", "not  not\tnot"],
    ["or else", "to"],
]


def _write_batch(folder: str, i: int, lines: list[str]) -> None:
    with open(os.path.join(folder, f"part-{i}.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _expected(batches) -> dict[str, int]:
    return dict(Counter(w for lines in batches for line in lines for w in line.split()))


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_word_counts_survive_restarts_and_snapshots(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, ckpt, out, snaps = (os.path.join(root, n) for n in ("in", "ckpt", "out", "snapshots"))
    os.makedirs(source)
    for i, lines in enumerate(BATCHES):
        _write_batch(source, i, lines)
        _run(start_word_counts(spark, source, ckpt, out))  # a restart from the checkpoint each time
        if i == 1:
            covered = snapshot_counts(spark, out, snaps, "word", "count")
            assert covered >= 1
        want = _expected(BATCHES[: i + 1])
        plain = {r["word"]: r["count"] for r in latest_counts(spark, out, "word", "count").collect()}
        snapped = {r["word"]: r["count"] for r in latest_counts(spark, out, "word", "count", snaps).collect()}
        assert plain == want
        assert snapped == want
    again = snapshot_counts(spark, out, snaps, "word", "count")
    assert again > covered
    assert {r["word"]: r["count"] for r in latest_counts(spark, out, "word", "count", snaps).collect()} == _expected(
        BATCHES
    )


def _arrivals(spark, schema: str, batches: list[list[tuple]], start) -> Iterator[str]:
    """Feed Parquet files one after another to a stream that restarts each time; yield its output folder."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, ckpt, out = (os.path.join(root, n) for n in ("in", "ckpt", "out"))
    for rows in batches:
        part = spark.createDataFrame(rows, schema)
        part.coalesce(1).write.mode("append").parquet(source)
        _run(start(spark, source, part.schema, ckpt, out))
        yield out


def test_a_late_question_joins_two_sessions(spark):
    at = lambda day, hour: datetime(2024, 5, day, hour)  # made-up questions
    batches = [
        [(1, 7, at(1, 9), None), (2, 7, at(3, 9), at(4, 0)), (3, None, at(1, 9), None)],
        [(4, 7, at(2, 9), None), (2, 7, at(3, 9), at(4, 0))],  # exactly a day after: still two; and a copy
        [(5, 7, at(2, 8), None), (6, 8, at(9, 0), None)],
        [(7, 7, at(2, 20), None)],
    ]
    wanted = [
        {(7, at(1, 9), at(1, 9), 1, 0), (7, at(3, 9), at(3, 9), 1, 1)},
        {(7, at(1, 9), at(1, 9), 1, 0), (7, at(2, 9), at(2, 9), 1, 0), (7, at(3, 9), at(3, 9), 1, 1)},
        {(7, at(1, 9), at(2, 9), 3, 0), (7, at(3, 9), at(3, 9), 1, 1), (8, at(9, 0), at(9, 0), 1, 0)},
        {(7, at(1, 9), at(3, 9), 5, 1), (8, at(9, 0), at(9, 0), 1, 0)},
    ]
    schema = "post_id long, owner_user_id long, post_creation_date timestamp_ntz, post_closed_date timestamp_ntz"
    for out, want in zip(_arrivals(spark, schema, batches, start_owner_sessions), wanted, strict=True):
        assert {tuple(r) for r in latest_sessions(spark, out).collect()} == want


def test_late_readings_correct_their_hour(spark):
    at = lambda hour, minute: datetime(2024, 3, 31, hour, minute)  # made-up readings
    batches = [
        [(1, 5, at(2, 59), 10.0), (2, 5, at(3, 0), None), (3, 5, at(3, 1), float("nan"))],
        [(1, 5, at(2, 59), 10.0), (4, 5, at(2, 0), 20.0)],
    ]
    wanted = [{(at(2, 0), 1, 10.0), (at(3, 0), 2, None)}, {(at(2, 0), 2, 15.0), (at(3, 0), 2, None)}]
    columns = ["air_temp", "air_pressure", "relative_humidity", "avg_wind_speed", "rain_accumulation"]
    schema = "row_id long, station_id int, reading_ts timestamp_ntz, " + ", ".join(f"{c} double" for c in columns)
    batches = [[(*r, None, None, None, None) for r in rows] for rows in batches]
    for out, want in zip(_arrivals(spark, schema, batches, start_station_hours), wanted, strict=True):
        hours = latest_counts(spark, out, HOUR_KEY, HOUR_VALUES).select("hour_start", "n_readings", "temp_mean")
        assert {tuple(r) for r in hours.collect()} == want
