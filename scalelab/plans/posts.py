"""Jobs over the forum-question export (table ``forum_posts``).

The flagship job, :func:`prepare_post_text`, turns each question into one text
column plus a frequency-coded close-status label and stages the result as
Parquet.  The other jobs profile the export (counts, nulls, distincts, pivots,
ranges), code and merge its columns, number and split its rows, and build the
word vocabulary and padded word-rank sequences a sequence model consumes.

Each public job takes ``(spark, data_dir)``, reads
``<data_dir>/forum_posts.parquet`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over a ``forum_posts`` view;
the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from scalelab.functions.arrays import explode_elements
from scalelab.functions.text import (
    concat_text,
    fill_tag,
    lowercase,
    merge_tags,
    strip_whitespace,
    trim_spaces,
    wrap_array,
)
from scalelab.operators.clean import STATUS_CODES, drop_header_rows, map_labels
from scalelab.operators.features import (
    apply_index,
    encode_sequences,
    fit_vocabulary,
    frequency_index,
    minmax_bounds,
    minmax_scale,
    tokens_for_sequences,
    vocabulary_lookup,
)
from scalelab.operators.ordering import exact_split, first_rows, random_split, row_index
from scalelab.operators.profile import (
    approx_distinct,
    approx_quantiles,
    column_info,
    count_distinct_values,
    describe_quartiles,
    distinct_values,
    null_counts,
    pivot_counts,
    ranked_counts,
)
from scalelab.session import default_parallelism, fresh_path
from scalelab.sources.files import read_csv_multiline, read_parquet, read_table, sql_query, write_parquet

TEXT_COLS = ("title", "body_markdown")
TAG_COLS = ("tag1", "tag2", "tag3", "tag4", "tag5")
STATUS_LEVELS = tuple(STATUS_CODES)
HEADER_STATUS = "OpenStatus"


# The export's fixed schema: read exports with it instead of inferring types.
POSTS_SCHEMA = StructType(
    [
        StructField("post_id", LongType()),
        StructField("post_creation_date", TimestampNTZType()),
        StructField("owner_user_id", LongType()),
        StructField("owner_creation_date", TimestampNTZType()),
        StructField("reputation_at_post_creation", LongType()),
        StructField("owner_undeleted_answer_count", LongType()),
        StructField("title", StringType()),
        StructField("body_markdown", StringType()),
        *[StructField(t, StringType()) for t in TAG_COLS],
        StructField("post_closed_date", TimestampNTZType()),
        StructField("open_status", StringType()),
    ]
)


def load_posts(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, f"{data_dir}/forum_posts.parquet", spread)


def stage_posts(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Stage a headered multiline CSV export as Parquet for later jobs.

    The export is read with the fixed :data:`POSTS_SCHEMA`; header lines read
    as data (and rows without a status) are dropped; the rows are written to
    ``out_path`` as Parquet, failing if it exists, and read back from there.
    A multiline CSV file is read by one task, so its rows are dealt to the
    session's shuffle partitions before the write, and later jobs scan evenly
    sized files.
    """
    export = read_csv_multiline(spark, csv_path, schema=POSTS_SCHEMA, header=True)
    kept = drop_header_rows(export, "open_status", HEADER_STATUS)
    write_parquet(kept.repartition(default_parallelism(spark)), out_path)
    return read_parquet(spark, out_path)


# ---------------------------------------------------------------------------
# Flagship: prepared text with frequency-coded labels
# ---------------------------------------------------------------------------


def post_text(df: DataFrame) -> F.Column:
    """Title, body and the five tags (null tags as one space) joined by spaces, then
    trimmed of spaces; a null title or body gives null."""
    return trim_spaces(concat_text([F.col(c) for c in TEXT_COLS] + [fill_tag(c) for c in TAG_COLS]))


def prepare_posts(posts: DataFrame, text_only: bool = False) -> DataFrame:
    """Key, text, frequency-coded label and one-element text array per kept row.

    Header lines read as data and rows with a null status are dropped; the
    remaining status strings are coded by falling frequency.  With
    ``text_only``, rows whose text is null (no title or no body) are then
    left out; the codes still count every kept row.
    """
    kept = drop_header_rows(posts, "open_status", HEADER_STATUS)
    labels = frequency_index(kept, "open_status", out="open_status_cat")
    if text_only:
        kept = kept.where(F.col("title").isNotNull() & F.col("body_markdown").isNotNull())
    coded = apply_index(kept, labels, "open_status", "open_status_cat")
    text = post_text(coded)
    return coded.select(
        "post_id", text.alias("text"), "open_status_cat", wrap_array(text).alias("new_text")
    )


def prepare_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare every question and stage the rows as Parquet (failing if the folder exists)."""
    out = fresh_path(spark, "prepared_posts")
    write_parquet(prepare_posts(load_posts(spark, data_dir, spread=True)), out)
    return read_parquet(spark, out)


PREPARE_POST_TEXT_SQL = r"""
WITH kept AS (
  SELECT * FROM forum_posts WHERE regexp_replace(open_status, '\r$', '') <> 'OpenStatus'
), codes AS (
  SELECT open_status,
         CAST(row_number() OVER (ORDER BY count(*) DESC, open_status) - 1 AS DOUBLE) AS open_status_cat
  FROM kept GROUP BY open_status
), prepared AS (
  SELECT k.post_id,
         trim(k.title || ' ' || k.body_markdown || ' ' || coalesce(k.tag1, ' ') || ' ' || coalesce(k.tag2, ' ')
              || ' ' || coalesce(k.tag3, ' ') || ' ' || coalesce(k.tag4, ' ') || ' ' || coalesce(k.tag5, ' '), ' ')
           AS text,
         c.open_status_cat
  FROM kept k JOIN codes c ON k.open_status = c.open_status
)
SELECT post_id, text, open_status_cat, [text] AS new_text FROM prepared
"""


def prepared_posts_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the label code of the staged prepared rows, read back from Parquet."""
    staged = prepare_post_text(spark, data_dir)
    return describe_quartiles(staged, ["open_status_cat"])


PREPARED_POSTS_DESCRIBE_SQL = f"""
WITH prepared AS ({PREPARE_POST_TEXT_SQL})
SELECT 'open_status_cat' AS column_name, count(open_status_cat) AS count, avg(open_status_cat) AS mean,
       stddev_samp(open_status_cat) AS std, min(open_status_cat) AS min,
       quantile_cont(open_status_cat, 0.25) AS p25, quantile_cont(open_status_cat, 0.5) AS p50,
       quantile_cont(open_status_cat, 0.75) AS p75, max(open_status_cat) AS max
FROM prepared
"""


# ---------------------------------------------------------------------------
# Profiling
# ---------------------------------------------------------------------------

PROFILE_COUNTS_QUERY = """
SELECT count(*) AS n_rows,
       CAST({n_columns} AS INT) AS n_columns,
       count(owner_user_id) AS owner_non_null,
       count(DISTINCT owner_user_id) AS owner_distinct,
       count(DISTINCT owner_user_id) + max(CASE WHEN owner_user_id IS NULL THEN 1 ELSE 0 END) AS owner_values
FROM {view}
"""


def profile_counts(df: DataFrame) -> DataFrame:
    """Rows, columns, non-null owners, distinct owners, distinct owners with null as a value."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.count("owner_user_id").alias("owner_non_null"),
        F.count_distinct("owner_user_id").alias("owner_distinct"),
        count_distinct_values("owner_user_id").alias("owner_values"),
    )


def post_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size up the export through SQL over a named view (same counts as :func:`profile_counts`)."""
    posts = load_posts(spark, data_dir)
    view = "forum_posts_profile"
    query = PROFILE_COUNTS_QUERY.format(n_columns=len(posts.columns), view=view)
    return sql_query(spark, posts, view, query)


POST_PROFILE_COUNTS_SQL = PROFILE_COUNTS_QUERY.format(n_columns=15, view="forum_posts")


def post_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per text and label column, before and after null tags become one space."""
    posts = load_posts(spark, data_dir)
    cols = [*TEXT_COLS, *TAG_COLS, "open_status"]
    filled = posts.select(*cols, *[fill_tag(c).alias(f"filled {c}") for c in TAG_COLS])
    counted = null_counts(filled, filled.columns)
    is_filled = F.startswith("column_name", F.lit("filled "))
    name = F.when(is_filled, F.substring("column_name", 8, 100)).otherwise(F.col("column_name"))
    before = F.max(F.when(~is_filled, F.col("nulls")))
    return counted.groupBy(name.alias("column_name")).agg(
        before.alias("nulls_before"), F.coalesce(F.max(F.when(is_filled, F.col("nulls"))), before).alias("nulls_after")
    )


POST_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls_before, "
    + ("CAST(0 AS BIGINT)" if c in TAG_COLS else f"count(*) - count({c})")
    + " AS nulls_after FROM forum_posts"
    for c in [*TEXT_COLS, *TAG_COLS, "open_status"]
)


PIVOT_NAMES = [s.replace(" ", "_") for s in STATUS_LEVELS]


def post_owner_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per owner and exact close status; absent cells are null."""
    posts = load_posts(spark, data_dir)
    return pivot_counts(posts, "owner_user_id", "open_status", STATUS_LEVELS, PIVOT_NAMES)


POST_OWNER_STATUS_PIVOT_SQL = (
    "SELECT owner_user_id, "
    + ", ".join(
        f"CAST(sum(CASE WHEN open_status = '{lvl}' THEN 1 END) AS BIGINT) AS {name}"
        for lvl, name in zip(STATUS_LEVELS, PIVOT_NAMES)
    )
    + " FROM forum_posts WHERE owner_user_id IS NOT NULL AND open_status IN ("
    + ", ".join(f"'{lvl}'" for lvl in STATUS_LEVELS)
    + ") GROUP BY owner_user_id"
)


def open_owner_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners ranked by their number of questions that stayed open."""
    posts = load_posts(spark, data_dir).where(F.col("open_status") == F.lit("open"))
    return ranked_counts(posts, "owner_user_id", count_col="n_posts")


OPEN_OWNER_VALUE_COUNTS_SQL = """
SELECT owner_user_id, count(*) AS n_posts,
       CAST(row_number() OVER (ORDER BY count(*) DESC, owner_user_id) AS INT) AS rank
FROM forum_posts WHERE open_status = 'open' AND owner_user_id IS NOT NULL GROUP BY owner_user_id
"""


def answer_count_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each earlier-answer count occurs, most frequent first."""
    posts = load_posts(spark, data_dir)
    return ranked_counts(posts, "owner_undeleted_answer_count", count_col="n_rows")


ANSWER_COUNT_VALUE_COUNTS_SQL = """
SELECT owner_undeleted_answer_count, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, owner_undeleted_answer_count) AS INT) AS rank
FROM forum_posts GROUP BY owner_undeleted_answer_count
"""


def reputation_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest asker reputation at posting time."""
    posts = load_posts(spark, data_dir)
    return posts.agg(
        F.min("reputation_at_post_creation").alias("min_reputation"),
        F.max("reputation_at_post_creation").alias("max_reputation"),
    )


REPUTATION_RANGE_SQL = """
SELECT min(reputation_at_post_creation) AS min_reputation, max(reputation_at_post_creation) AS max_reputation
FROM forum_posts
"""


def reputation_minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reputation scaled into [0, 1] by bounds fitted once over the whole export."""
    posts = load_posts(spark, data_dir)
    lo, hi = minmax_bounds(posts, "reputation_at_post_creation")
    return posts.select(
        "post_id", minmax_scale("reputation_at_post_creation", lo, hi).alias("reputation_scaled")
    )


REPUTATION_MINMAX_SCALED_SQL = """
WITH b AS (SELECT min(reputation_at_post_creation) AS lo, max(reputation_at_post_creation) AS hi FROM forum_posts)
SELECT post_id,
       CASE WHEN b.hi = b.lo THEN NULL
            ELSE CAST(reputation_at_post_creation - b.lo AS DOUBLE) / CAST(b.hi - b.lo AS DOUBLE) END
         AS reputation_scaled
FROM forum_posts, b
"""


def post_status_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct close-status strings present, null included, compared exactly."""
    return distinct_values(load_posts(spark, data_dir), "open_status")


POST_STATUS_DISTINCT_SQL = "SELECT DISTINCT open_status FROM forum_posts"


def post_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position, type and non-null count of every column of the export."""
    return column_info(load_posts(spark, data_dir))


# Spark's names for the export's column types, as DuckDB reports them.
_TYPE_NAMES = "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END"

POST_COLUMN_INFO_SQL = (
    "WITH counts AS (SELECT "
    + ", ".join(f"count({c.name}) AS {c.name}" for c in POSTS_SCHEMA.fields)
    + " FROM forum_posts), info AS (SELECT column_name, CAST(ordinal_position AS INT) AS position, "
    + f"{_TYPE_NAMES} AS data_type FROM information_schema.columns WHERE table_name = 'forum_posts') "
    + "SELECT i.column_name, i.position, i.data_type, CASE i.column_name "
    + " ".join(f"WHEN '{c.name}' THEN c.{c.name}" for c in POSTS_SCHEMA.fields)
    + " END AS non_null FROM info i, counts c"
)


def post_owner_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null owners (HyperLogLog++, about 1% relative error)."""
    posts = load_posts(spark, data_dir)
    return posts.agg(approx_distinct("owner_user_id", rsd=0.01).cast("bigint").alias("owners"))


def reputation_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate quartiles of reputation at posting time."""
    posts = load_posts(spark, data_dir)
    q = approx_quantiles("reputation_at_post_creation", [0.25, 0.5, 0.75], accuracy=10000)
    return posts.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("q25"),
        F.col("q")[1].cast("bigint").alias("q50"),
        F.col("q")[2].cast("bigint").alias("q75"),
    )


# ---------------------------------------------------------------------------
# Coding and merging columns
# ---------------------------------------------------------------------------


def post_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed five-entry code of each question's status; anything else is null."""
    posts = load_posts(spark, data_dir)
    return posts.select("post_id", "open_status", map_labels("open_status").alias("status_code"))


STATUS_CODE_SQL_EXPR = (
    "CASE open_status "
    + " ".join(f"WHEN '{k}' THEN {v}" for k, v in STATUS_CODES.items())
    + " END"
)

POST_STATUS_CODES_SQL = f"SELECT post_id, open_status, CAST({STATUS_CODE_SQL_EXPR} AS INT) AS status_code FROM forum_posts"


def post_tags_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tags as one lowercase, end-stripped string."""
    posts = load_posts(spark, data_dir)
    return posts.select("post_id", merge_tags(list(TAG_COLS)).alias("tags"))


# White space as Java's Unicode \s sees it, spelled out for engines whose \s is ASCII-only.
UNICODE_SPACE_SQL = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
MERGED_TAGS_SQL_EXPR = (
    "regexp_replace(lower("
    + " || ' ' || ".join(f"coalesce({t}, ' ')" for t in TAG_COLS)
    + f"), '^{UNICODE_SPACE_SQL}+|{UNICODE_SPACE_SQL}+$', '', 'g')"
)

POST_TAGS_MERGED_SQL = f"SELECT post_id, {MERGED_TAGS_SQL_EXPR} AS tags FROM forum_posts"


def post_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close statuses coded from 0.0 by falling frequency (ties by text)."""
    posts = load_posts(spark, data_dir)
    return frequency_index(posts, "open_status", out="status_index", count_col="n_rows")


POST_LABEL_INDEX_SQL = """
SELECT open_status, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, open_status) - 1 AS DOUBLE) AS status_index
FROM forum_posts WHERE open_status IS NOT NULL GROUP BY open_status
"""


# ---------------------------------------------------------------------------
# Vocabulary and sequences
# ---------------------------------------------------------------------------


def sequence_rows(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with title and body: key, ``keep`` columns, text (title, body, merged tags), tokens."""
    rows = posts.where(F.col("title").isNotNull() & F.col("body_markdown").isNotNull())
    return rows.select("post_id", *keep, post_text_with_tags().alias("text")).withColumn(
        "tokens", tokens_for_sequences("text")
    )


def post_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct word of the question text ranked by falling frequency."""
    rows = sequence_rows(load_posts(spark, data_dir, spread=True))
    return fit_vocabulary(rows, "post_id", "tokens")


_SEQ_FILTER_SQL = "'!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~' || chr(9) || chr(10)"
SEQUENCE_ROWS_SQL = f"""
  SELECT post_id,
         list_filter(string_split(translate(lower(title || ' ' || body_markdown || ' ' || {MERGED_TAGS_SQL_EXPR}),
                                            {_SEQ_FILTER_SQL}, repeat(' ', 34)), ' '), lambda x: x <> '') AS tokens
  FROM forum_posts WHERE title IS NOT NULL AND body_markdown IS NOT NULL
"""

POST_VOCABULARY_SQL = f"""
WITH toks AS ({SEQUENCE_ROWS_SQL}),
ex AS (SELECT post_id, unnest(tokens) AS word, unnest(range(len(tokens))) AS pos FROM toks)
SELECT word, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, min(post_id * 10000000 + pos), word) AS rank
FROM ex GROUP BY word
"""


def post_sequences(
    spark: SparkSession, data_dir: str, num_words: int = 10000, maxlen: int = 200
) -> DataFrame:
    """Each question's words as vocabulary ranks, left-padded or cut to ``maxlen``."""
    rows = sequence_rows(load_posts(spark, data_dir, spread=True))
    vocab = fit_vocabulary(rows, "post_id", "tokens")
    lookup = vocabulary_lookup(vocab, num_words)
    return rows.select("post_id", encode_sequences("tokens", lookup, maxlen).alias("sequence"))


POST_SEQUENCES_SQL = f"""
WITH toks AS ({SEQUENCE_ROWS_SQL}),
ex AS (SELECT post_id, unnest(tokens) AS word, unnest(range(len(tokens))) AS pos FROM toks),
vocab AS (
  SELECT word, row_number() OVER (ORDER BY count(*) DESC, min(post_id * 10000000 + pos), word) AS rank
  FROM ex GROUP BY word
), vmap AS (SELECT map(list(word), list(CAST(rank AS INT))) AS m FROM vocab WHERE rank < 10000),
coded AS (
  SELECT post_id, list_filter(list_transform(tokens, lambda w: m[w]), lambda r: r IS NOT NULL) AS r FROM toks, vmap
)
SELECT post_id,
       CASE WHEN len(r) >= 200 THEN r[len(r) - 199:]
            ELSE list_concat(CAST(list_transform(range(200 - len(r)), lambda x: 0) AS INT[]), r) END AS sequence
FROM coded
"""


# ---------------------------------------------------------------------------
# Ordering and splits
# ---------------------------------------------------------------------------


def post_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows numbered 0..n-1 by post id, gap-free at any partitioning."""
    posts = load_posts(spark, data_dir).select("post_id")
    return row_index(posts, ["post_id"]).select("post_id", "row_index")


POST_ROW_INDEX_SQL = "SELECT post_id, row_number() OVER (ORDER BY post_id) - 1 AS row_index FROM forum_posts"


def head_tail(df: DataFrame, order_by: str, head: int, tail: int) -> DataFrame:
    """First ``head`` and last ``tail`` rows in key order, each side numbered from 1.

    Both sides are distributed top-k selections; the numbering window only
    ever sees the ``head`` (or ``tail``) rows already selected.
    """
    cols = df.columns
    ascending = Window.orderBy(F.col(order_by).asc())
    head_rows = first_rows(df, head, [order_by]).withColumn("side", F.lit("head"))
    tail_rows = df.orderBy(F.col(order_by).desc()).limit(tail).withColumn("side", F.lit("tail"))
    return (
        head_rows.withColumn("position", F.row_number().over(ascending))
        .unionByName(tail_rows.withColumn("position", F.row_number().over(ascending)))
        .select("side", F.col("position").cast("int"), *cols)
    )


def post_head_tail(spark: SparkSession, data_dir: str, head: int = 3, tail: int = 13) -> DataFrame:
    """The first 3 and last 13 questions by post id."""
    return head_tail(load_posts(spark, data_dir), "post_id", head, tail)


POST_HEAD_TAIL_SQL = """
WITH h AS (SELECT * FROM forum_posts ORDER BY post_id LIMIT 3),
     t AS (SELECT * FROM forum_posts ORDER BY post_id DESC LIMIT 13)
SELECT 'head' AS side, CAST(row_number() OVER (ORDER BY post_id) AS INT) AS position, * FROM h
UNION ALL
SELECT 'tail' AS side, CAST(row_number() OVER (ORDER BY post_id) AS INT) AS position, * FROM t
"""


def post_random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """About 70/30 train/test by a seeded hash of post id."""
    posts = load_posts(spark, data_dir).select("post_id")
    return random_split(posts, [0.7, 0.3], ["post_id"], seed)


def post_exact_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exactly ceil(0.2 n) rows as test, chosen by a seeded hash."""
    posts = load_posts(spark, data_dir).select("post_id")
    return exact_split(posts, 0.2, ["post_id"], seed)


def status_code_column() -> F.Column:
    return map_labels("open_status")


def post_text_with_tags() -> F.Column:
    """Title, body and merged lowercase tags joined by single spaces (null if title or body is)."""
    return concat_text([F.col("title"), F.col("body_markdown"), merge_tags(list(TAG_COLS))])



# ---------------------------------------------------------------------------
# Tags
# ---------------------------------------------------------------------------


def tidy_tags() -> F.Column:
    """The distinct tags in column order, lowercased and stripped; empty if there are none."""
    cleaned = F.transform(F.array(*[F.col(t) for t in TAG_COLS]), lambda t: strip_whitespace(lowercase(t)))
    return F.array_distinct(F.filter(cleaned, lambda t: t.isNotNull() & (t != F.lit(""))))


def post_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per tag, tags lowercased and stripped, ranked by count then tag.

    A tag is counted once per question row even when two tag columns spell it
    alike; repeated export lines count each time.  Shows which topics
    dominate the export and folds the spelling variants of a tag together.
    """
    posts = load_posts(spark, data_dir)
    return ranked_counts(explode_elements(posts, tidy_tags(), "tag"), "tag", count_col="n_posts")


POST_TAG_COUNTS_SQL = f"""
WITH t AS (
  SELECT unnest(list_distinct(list_filter(
           [{", ".join(f"regexp_replace(lower({t}), '^{UNICODE_SPACE_SQL}+|{UNICODE_SPACE_SQL}+$', '', 'g')" for t in TAG_COLS)}],
           lambda x: x IS NOT NULL AND x <> ''))) AS tag
  FROM forum_posts
)
SELECT tag, count(*) AS n_posts, CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INT) AS rank
FROM t GROUP BY tag
"""


# ---------------------------------------------------------------------------
# Close status by reputation band
# ---------------------------------------------------------------------------


def reputation_cuts(posts: DataFrame, bands: int = 10, accuracy: int = 10000) -> list[int]:
    """Distinct approximate quantile cut points splitting reputation into ``bands`` bands.

    One pass of a quantile sketch; the result is at most ``bands - 1``
    values, whatever the table size.  Repeated cut points (many askers with
    the same reputation) are merged, so every band is non-empty.
    """
    probs = [i / bands for i in range(1, bands)]
    q = posts.agg(approx_quantiles("reputation_at_post_creation", probs, accuracy).alias("q")).first()["q"]
    return sorted({int(v) for v in (q or [])})


def status_shares(rows: DataFrame, group: str, total: str, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Questions per ``group`` value and fixed close status, with each status's share of its group.

    Only rows with one of the five fixed statuses count.  One grouped pass
    counts every status per group with conditional sums (partially
    aggregated before the shuffle, so a very common group value costs one
    row per task); each group is then unfolded into one row per status,
    statuses with no question included as zero.  ``extra`` adds further
    per-group aggregates beside the group key.
    """
    extra = dict(extra or {})
    kept = rows.where(F.col("open_status").isin(list(STATUS_LEVELS)))
    per_group = kept.groupBy(group).agg(
        *[agg.alias(name) for name, agg in extra.items()],
        F.count(F.lit(1)).alias(total),
        *[F.count_if(F.col("open_status") == F.lit(s)).alias(f"_n{i}") for i, s in enumerate(STATUS_LEVELS)],
    )
    unfolded = per_group.select(
        group, *extra, total,
        F.inline(
            F.array(*[
                F.struct(F.lit(s).alias("open_status"), F.col(f"_n{i}").alias("n_posts"))
                for i, s in enumerate(STATUS_LEVELS)
            ])
        ),
    )
    return unfolded.select(
        group, *extra, "open_status", "n_posts", total, (F.col("n_posts") / F.col(total)).alias("share")
    )


def status_by_band(posts: DataFrame, cuts: list[int]) -> DataFrame:
    """Close-status shares per reputation band: band ``b`` holds the questions with
    exactly ``b`` cut points at or below their reputation, so band 0 is the lowest."""
    cut_arr = F.lit(cuts).cast("array<bigint>") if cuts else F.array().cast("array<bigint>")
    rep = F.col("reputation_at_post_creation")
    rows = posts.select(
        F.size(F.filter(cut_arr, lambda c: c <= rep)).cast("int").alias("band"), rep.alias("rep"), "open_status"
    )
    return status_shares(
        rows, "band", "band_posts", {"band_low": F.min("rep"), "band_high": F.max("rep")}
    ).select("band", "band_low", "band_high", "open_status", "n_posts", "band_posts", "share")


def post_status_by_reputation_band(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Share of each close status within each reputation decile band of the askers.

    Shows whether closing depends on the asker's standing, that is, whether
    reputation is worth keeping as a model feature.  Bands come from one
    approximate-quantile pass; counting is exact within them.
    """
    posts = load_posts(spark, data_dir)
    return status_by_band(posts, reputation_cuts(posts, bands))


# The same counts for given cut points, with ``{cuts}`` a list literal such as [3, 10, 57].
STATUS_BY_BAND_SQL_TEMPLATE = (
    "WITH r AS (SELECT CAST(len(list_filter(CAST({cuts} AS BIGINT[]), lambda c: c <= reputation_at_post_creation))"
    " AS INT) AS band, reputation_at_post_creation AS rep, open_status FROM forum_posts WHERE open_status IN ("
    + ", ".join(f"'{s}'" for s in STATUS_LEVELS)
    + ")), b AS (SELECT band, min(rep) AS band_low, max(rep) AS band_high, count(*) AS band_posts"
    " FROM r GROUP BY band), c AS (SELECT band, open_status, count(*) AS n FROM r GROUP BY band, open_status),"
    " s AS (SELECT unnest(["
    + ", ".join(f"'{s}'" for s in STATUS_LEVELS)
    + "]) AS open_status)"
    " SELECT b.band, b.band_low, b.band_high, s.open_status, coalesce(c.n, 0) AS n_posts, b.band_posts,"
    " CAST(coalesce(c.n, 0) AS DOUBLE) / b.band_posts AS share"
    " FROM b CROSS JOIN s LEFT JOIN c ON c.band = b.band AND c.open_status = s.open_status"
)


def post_status_by_creation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each close status among the questions posted in each calendar month.

    Tests whether the posting time carries any signal about closing before
    the creation date is dropped from the features: flat shares across
    months say it does not.
    """
    posts = load_posts(spark, data_dir)
    rows = posts.select(F.trunc(F.to_date("post_creation_date"), "month").alias("month"), "open_status")
    return status_shares(rows, "month", "month_posts")


POST_STATUS_BY_CREATION_MONTH_SQL = (
    "WITH r AS (SELECT CAST(date_trunc('month', post_creation_date) AS DATE) AS month, open_status"
    " FROM forum_posts WHERE open_status IN ("
    + ", ".join(f"'{s}'" for s in STATUS_LEVELS)
    + ")), m AS (SELECT month, count(*) AS month_posts FROM r GROUP BY month),"
    " c AS (SELECT month, open_status, count(*) AS n FROM r GROUP BY month, open_status),"
    " s AS (SELECT unnest(["
    + ", ".join(f"'{s}'" for s in STATUS_LEVELS)
    + "]) AS open_status)"
    " SELECT m.month, s.open_status, coalesce(c.n, 0) AS n_posts, m.month_posts,"
    " CAST(coalesce(c.n, 0) AS DOUBLE) / m.month_posts AS share"
    " FROM m CROSS JOIN s LEFT JOIN c ON c.month = m.month AND c.open_status = s.open_status"
)
