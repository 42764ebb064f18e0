"""Structured Streaming jobs that keep results current as files arrive.

All jobs read a folder as a file stream, keep their progress in a
checkpoint folder and can be stopped and restarted from it at any time:

* :func:`start_word_counts` and :func:`start_status_counts` keep running
  counts in the streaming state store.  Each micro-batch's updated keys are
  written with ``foreachBatch`` to an ``epoch=<id>`` folder, overwriting it,
  so a replayed batch after a failure rewrites the same folder instead of
  adding to it.  :func:`latest_counts` reads the current value of every key:
  its value in the newest epoch that touched it.  :func:`snapshot_counts`
  folds the epochs written so far into one table, so reads of a
  long-running stream scan that table plus the epochs after it.
* :func:`start_station_hours` and :func:`start_owner_sessions` report hourly
  weather and bursts of questions the same way.  Each row counts for its own
  time stamp, so late rows correct what was reported before, and copies of a
  row count once however far apart they arrive.
* :func:`start_prepared_posts` and :func:`start_post_predictions` append
  prepared questions, or their predicted close status, to a Parquet folder
  through the file sink, whose commit log makes each input row land exactly
  once.

No watermark is set, so late rows are processed like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from scalelab.functions.arrays import argmax
from scalelab.operators.clean import map_labels
from scalelab.operators.profile import word_count
from scalelab.operators.text_model import load_text_model, text_terms
from scalelab.plans.posts import post_text, post_text_with_tags


def _epoch_writer(output_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/epoch={epoch_id}")

    return write


def _start_counts(
    counts: DataFrame, checkpoint_dir: str, output_dir: str, available_now: bool, name: str
) -> StreamingQuery:
    writer = (
        counts.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(_epoch_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_word_counts(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count tokens of the text lines arriving in ``source_dir``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(source_dir)
    return _start_counts(word_count(lines, "value"), checkpoint_dir, output_dir, available_now, "word_counts")


def start_status_counts(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count questions per exact close status (null is a status) as Parquet files arrive."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    posts = reader.load(source_dir)
    counts = posts.groupBy("open_status").agg(F.count(F.lit(1)).alias("n_rows"))
    return _start_counts(counts, checkpoint_dir, output_dir, available_now, "status_counts")


def _newest_snapshot(spark: SparkSession, snapshot_dir: str | None) -> int | None:
    """Epoch covered by the newest complete snapshot below ``snapshot_dir``, if any."""
    if not snapshot_dir:
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(snapshot_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    done = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return max(done) if done else None


def _names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _newest(updates: DataFrame, key: str | Sequence[str], value: str | Sequence[str]) -> DataFrame:
    newest = F.max_by(F.struct(*_names(value)), F.col("epoch")).alias("newest")
    return updates.groupBy(*_names(key)).agg(newest).select(*_names(key), "newest.*")


def latest_counts(
    spark: SparkSession, output_dir: str, key: str | Sequence[str], value: str | Sequence[str],
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Current value per key: the one written by the newest epoch that updated it.

    With ``snapshot_dir``, the newest snapshot written by :func:`snapshot_counts`
    stands in for every epoch it covers, and only later epoch folders are
    read (the epoch filter prunes folders before any file is opened), so the
    cost of a read stays bounded however long the stream has run.
    """
    updates = spark.read.parquet(output_dir)
    upto = _newest_snapshot(spark, snapshot_dir)
    if upto is not None:
        snapshot = spark.read.parquet(f"{snapshot_dir}/upto={upto}").select(
            *_names(key), *_names(value), F.lit(upto).cast(updates.schema["epoch"].dataType).alias("epoch")
        )
        updates = updates.where(F.col("epoch") > F.lit(upto)).select(*_names(key), *_names(value), "epoch").unionByName(snapshot)
    return _newest(updates, key, value)


def snapshot_counts(
    spark: SparkSession, output_dir: str, snapshot_dir: str, key: str | Sequence[str], value: str | Sequence[str]
) -> int:
    """Fold every epoch written so far into one snapshot table; return the epoch it covers.

    The snapshot goes to ``<snapshot_dir>/upto=<epoch>`` and is read by
    :func:`latest_counts` only once Spark has marked it complete, so a
    snapshot interrupted half-way is ignored.  Nothing is deleted: epoch
    folders the snapshot covers can be removed by the operator afterwards.
    Safe to run while the stream keeps writing, since epochs newer than the
    snapshot are read from their own folders.
    """
    updates = spark.read.parquet(output_dir)
    upto = updates.agg(F.max("epoch")).first()[0]
    if upto is None:
        raise ValueError(f"no epoch written below {output_dir}")
    # Fold only the epochs up to ``upto`` (and the previous snapshot), so that
    # epochs committed while this runs never enter a snapshot labelled ``upto``.
    parts = updates.where(F.col("epoch") <= F.lit(upto)).select(*_names(key), *_names(value), "epoch")
    previous = _newest_snapshot(spark, snapshot_dir)
    if previous is not None:
        earlier = spark.read.parquet(f"{snapshot_dir}/upto={previous}").select(
            *_names(key), *_names(value), F.lit(previous).cast(updates.schema["epoch"].dataType).alias("epoch")
        )
        parts = parts.where(F.col("epoch") > F.lit(previous)).unionByName(earlier)
    _newest(parts, key, value).write.mode("error").parquet(f"{snapshot_dir}/upto={upto}")
    return int(upto)


# ---------------------------------------------------------------------------
# Hourly weather and bursts of questions
# ---------------------------------------------------------------------------

HOUR_KEY = ("station_id", "hour_start")
HOUR_VALUES = ("n_readings", "temp_mean", "pressure_mean", "humidity_mean", "wind_mean", "rain_total")


def station_hours(readings: DataFrame) -> DataFrame:
    """Readings and their means per station and clock hour; a missing measurement is skipped."""
    present = lambda c: F.when(~F.isnan(c), F.col(c))
    return readings.dropDuplicates(["row_id"]).groupBy("station_id", F.window("reading_ts", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(present("air_temp")).alias("temp_mean"), F.avg(present("air_pressure")).alias("pressure_mean"),
        F.avg(present("relative_humidity")).alias("humidity_mean"), F.avg(present("avg_wind_speed")).alias("wind_mean"),
        F.sum(present("rain_accumulation")).alias("rain_total"),
    ).select("station_id", F.col("hour.start").alias("hour_start"), *HOUR_VALUES)


def start_station_hours(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep hourly means per station current; read them with ``latest_counts(..., HOUR_KEY, HOUR_VALUES)``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start_counts(station_hours(reader.load(source_dir)), checkpoint_dir, output_dir, available_now, "station_hours")


SESSION_KEY = ("owner_user_id", "session_start")
SESSION_VALUES = ("session_end", "n_questions", "n_closed")
SESSION_STATE = "starts array<bigint>, ends array<bigint>, questions array<bigint>, closed array<bigint>"
#: A pause this long ends a burst of questions.
SESSION_PAUSE = "24 hours"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def join_sessions(sessions: np.ndarray, pause: int) -> np.ndarray:
    """Sessions (rows start, end, questions, closed) joined wherever less than ``pause`` lies between them."""
    starts, ends, questions, closed = sessions[:, np.argsort(sessions[0], kind="stable")]
    reached = np.maximum.accumulate(ends)
    first = np.flatnonzero(np.concatenate([[True], starts[1:] - reached[:-1] >= pause]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return np.stack([starts[first], reached[last], np.add.reduceat(questions, first), np.add.reduceat(closed, first)])


def _update_sessions(pause: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # An account has at most one session a day, so its state stays small however much it asks.
        known = np.array(state.get, dtype=np.int64) if state.exists else np.empty((4, 0), dtype=np.int64)
        joined = known
        for batch in batches:
            asked = batch["asked"].to_numpy(np.int64)
            new = np.stack([asked, asked, np.ones_like(asked), batch["is_closed"].to_numpy(np.int64)])
            joined = join_sessions(np.concatenate([joined, new], axis=1), pause)
        state.update(tuple(row.tolist() for row in joined))
        before = {tuple(s) for s in known.T.tolist()}
        changed = [s for s in joined.T.tolist() if tuple(s) not in before]
        # A session that another one took in is reported once more, without questions.
        changed += [[start, start, 0, 0] for start in np.setdiff1d(known[0], joined[0]).tolist()]
        rows = pd.DataFrame(changed, columns=["start", "end", "n_questions", "n_closed"], dtype="int64")
        rows.insert(0, "owner_user_id", key[0])
        yield rows

    return update


def owner_sessions(posts: DataFrame, pause: str = SESSION_PAUSE) -> DataFrame:
    """New and changed sessions of each asker, from a stream of questions."""
    micros = int(pd.Timedelta(pause).total_seconds() * 1_000_000)
    questions = posts.where("owner_user_id IS NOT NULL").select(
        "post_id", "owner_user_id", F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, post_creation_date)").alias("asked"),
        F.col("post_closed_date").isNotNull().alias("is_closed"),
    ).dropDuplicates(["post_id"])
    sessions = questions.groupBy("owner_user_id").applyInPandasWithState(
        _update_sessions(micros), "owner_user_id bigint, start bigint, end bigint, n_questions bigint, n_closed bigint",
        SESSION_STATE, "update", GroupStateTimeout.NoTimeout,
    )
    time = lambda c: F.expr(f"timestampadd(MICROSECOND, {c}, {EPOCH})")
    return sessions.select(
        "owner_user_id", time("start").alias("session_start"), time("end").alias("session_end"), "n_questions", "n_closed"
    )


def start_owner_sessions(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each asker's bursts of questions current; read them with :func:`latest_sessions`."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start_counts(owner_sessions(reader.load(source_dir)), checkpoint_dir, output_dir, available_now, "owner_sessions")


def latest_sessions(spark: SparkSession, output_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Every session as it stands now."""
    return latest_counts(spark, output_dir, SESSION_KEY, SESSION_VALUES, snapshot_dir).where("n_questions > 0")


# ---------------------------------------------------------------------------
# Prepared questions and predictions
# ---------------------------------------------------------------------------


def prepared_stream(posts: DataFrame) -> DataFrame:
    """Questions with one of the five fixed statuses: key, prepared text and fixed code."""
    coded = posts.withColumn("status_code", map_labels("open_status"))
    return coded.where(F.col("status_code").isNotNull()).select(
        "post_id", post_text(coded).alias("text"), "status_code"
    )


def _start_append(
    rows: DataFrame, checkpoint_dir: str, output_dir: str, available_now: bool, name: str
) -> StreamingQuery:
    """Append rows to a Parquet folder, each exactly once."""
    writer = (
        rows.writeStream.queryName(name)
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_prepared_posts(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append prepared questions from Parquet files arriving in ``source_dir`` to ``output_dir``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = prepared_stream(reader.load(source_dir))
    return _start_append(rows, checkpoint_dir, output_dir, available_now, "prepared_posts")


def predicted_stream(posts: DataFrame, model_path: str) -> DataFrame:
    """Questions with title and body: key, most probable status code (lowest on ties) and its probability."""
    rows = posts.where(F.col("title").isNotNull() & F.col("body_markdown").isNotNull())
    score = load_text_model(posts.sparkSession, model_path)
    scored = rows.select("post_id", score(text_terms(post_text_with_tags())).alias("p"))
    return scored.select("post_id", argmax("p").alias("prediction"), F.array_max("p").alias("probability"))


def start_post_predictions(
    spark: SparkSession, source_dir: str, schema: StructType, model_path: str, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the saved text model's predictions for questions arriving in ``source_dir`` to ``output_dir``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = predicted_stream(reader.load(source_dir), model_path)
    return _start_append(rows, checkpoint_dir, output_dir, available_now, "post_predictions")
