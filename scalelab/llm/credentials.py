"""Secrets in documents, judged by who else has them.

Three fixed patterns find assignments of passwords and tokens, cloud access
keys and long hexadecimal strings.  A wider pattern finds any long string that
mixes letters and digits.  How a string is shared tells what it is: the same
value under many owners, or in very many repositories of a few, is an example
copied from documentation, while a value that few have is most likely a live
credential.  Values are therefore
hashed and counted over the whole corpus by distinct repositories and owners.

Only documents with a find are shuffled, and of those only hashes and
positions.  Everything is built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.tables import load, row_key
from scalelab.session import fresh_path


@dataclass(frozen=True)
class SecretPattern:
    """A kind of secret: the value is ``group`` of ``pattern``, at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int
    min_length: int


FIXED_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Any string of 24 or more letters and digits that has both; words of prose have no digits.
OPAQUE = SecretPattern("opaque", r"(?<![A-Za-z0-9])(?=[A-Za-z]{0,23}[0-9])(?=[0-9]{0,23}[A-Za-z])[A-Za-z0-9]{24,}", 0, 24)

#: A value that more owners have, or that is in more repositories, is an example.
MAX_OWNERS = 3
MAX_REPOSITORIES = 100

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _spans(text: str, find: SecretPattern, rank: int) -> Column:
    """The finds of one pattern with their positions in code points.

    Splitting at the pattern gives the text between the finds, so each find
    starts where the lengths before it add up to.
    """
    hits = F.regexp_extract_all(text, F.lit(find.pattern), 0)
    parts = F.arrays_zip(
        F.slice(F.split(text, find.pattern, -1), 1, F.size(hits)),
        hits,
        F.regexp_extract_all(text, F.lit(find.pattern), find.group),
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["0"])
        end = start + F.length(part["1"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(find.kind).alias("kind"), part["2"].alias("value"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    spans = F.aggregate(
        parts, start, add, lambda state: F.filter(state["spans"], lambda s: F.length(s["value"]) >= find.min_length)
    )
    return F.when(F.rlike(F.col(text), F.lit(find.pattern)), spans).otherwise(F.lit(None).cast(_SPANS))


def find_secrets(docs: DataFrame, text: str, patterns: tuple[SecretPattern, ...]) -> Column:
    """All finds of the patterns, by start, then in the order of the patterns."""
    none = F.array().cast(_SPANS)
    found = [F.coalesce(_spans(text, p, i), none) for i, p in enumerate(patterns)]
    return F.array_sort(F.concat(*found))


def ownership(finds: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value hash.

    A repository belongs to one owner.  Copies are first reduced to one row
    per value, owner and repository, so a value found everywhere is counted
    from partial results of many tasks.
    """
    return (
        finds.select("value_hash", "owner", "repository").distinct()
        .groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value_hash")
        .agg(F.count(F.lit(1)).alias("n_owners"), F.sum("repositories").alias("n_repositories"))
    )


def with_secrets(docs: DataFrame, text: str, owner: str, repository: str) -> DataFrame:
    """(row, key, owner, repository, finds): the documents with what any pattern finds in them, staged.

    The patterns are the costly part, so they run once over each text.  A
    document's own columns stay together in ``row``, where none can clash.  A
    null owner or repository counts as one of its own.
    """
    name = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    path = fresh_path(docs.sparkSession, "secret_finds")
    docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key(text).alias("key"),
        name(owner).alias("owner"), name(repository).alias("repository"),
        find_secrets(docs, text, (*FIXED_PATTERNS, OPAQUE)).alias("finds"),
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def live_secrets(
    searched: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES
) -> DataFrame:
    """(key, start, rank, end, kind, value_hash) of every find whose value few have.

    Few are ``max_owners`` owners at most, with it in ``max_repositories``
    repositories at most.
    """
    finds = (
        searched.where(F.size("finds") > 0).select("key", "owner", "repository", F.explode("finds").alias("find"))
        .select("key", "owner", "repository", "find.*", F.sha2("find.value", 256).alias("value_hash"))
    )
    few = ownership(finds).where((F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories))
    return finds.join(few, "value_hash").select("key", "start", "rank", "end", "kind", "value", "value_hash")


def attach_by_document(searched: DataFrame, found: DataFrame) -> DataFrame:
    """``searched`` with the columns of ``found``, null where a document has no row there.

    Documents without a find, by far the most, are passed by and not shuffled.
    """
    suspects = searched.where(F.size("finds") > 0).alias("d")
    columns = [c for c in found.columns if c != "key"]
    joined = suspects.join(
        found.alias("f"),
        F.col("d.key.id").eqNullSafe(F.col("f.key.id")) & (F.col("d.key.text_hash") == F.col("f.key.text_hash")), "left",
    ).select("d.*", *[F.col(f"f.{c}") for c in columns])
    return searched.where(F.size("finds") == 0).unionByName(joined, allowMissingColumns=True)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def scan_secrets(docs: DataFrame, text: str = "text", owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row per document with its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the finds of the fixed
    patterns and ``base_sha256`` is the hash of their list.  ``spans`` lists
    those and, as ``opaque``, further live-looking strings.  ``n_live`` counts the
    distinct live-looking values.  Positions are code
    points, the end exclusive.  Null and empty texts have no finds; repeated
    rows each get their own result.
    """
    # Only the id is taken along from the documents.
    searched = with_secrets(docs.select("doc_id", text, owner), text, owner, "doc_id").withColumn("row", F.col("row.doc_id"))
    live = live_secrets(searched, max_owners).groupBy("key").agg(
        F.collect_set(F.when(F.col("kind") == OPAQUE.kind, F.struct("start", "rank", "end", "kind"))).alias("more"),
        F.count_distinct("value_hash").alias("n_live"),
    )
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    base = attach_by_document(searched, live).withColumn("base", plain(F.filter("finds", lambda s: s["kind"] != OPAQUE.kind)))
    # An opaque string that a fixed pattern has already covered is not listed twice.
    new = F.filter(F.coalesce("more", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")), lambda s: ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return base.select(
        F.col("row").alias("doc_id"), *[_count(p.kind).alias(f"n_{p.kind}") for p in FIXED_PATTERNS],
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("base", new))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"),
    )


def redact_secrets(docs: DataFrame, text: str = "text", owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """The documents with every live-looking secret replaced by ``[SECRET]``.

    Only the value is replaced, and only where it was found: the same word
    elsewhere in the text stays.  So do examples that many owners or very many
    documents share.  Columns keep their names and order.
    """
    searched = with_secrets(docs, text, owner, "doc_id")
    value = F.struct((F.col("end") - F.length("value")).alias("start"), "end")  # a find ends with its value
    live = live_secrets(searched, max_owners).groupBy("key").agg(F.array_sort(F.collect_set(value)).alias("live"))
    whole = F.col(f"row.`{text}`")
    # What comes before each secret: from the furthest end so far, as finds of two patterns may overlap.
    ends_before = lambda i: F.coalesce(F.array_max(F.transform(F.slice("live", 1, i), lambda s: s["end"])), F.lit(0))
    before = F.transform("live", lambda s, i: F.struct(ends_before(i).alias("from"), s["start"].alias("to")))
    kept = F.transform(
        F.filter(before, lambda gap: (gap["from"] <= gap["to"])), lambda gap: F.substring(whole, gap["from"] + 1, gap["to"] - gap["from"])
    )
    rest = F.substring(whole, F.array_max(F.transform("live", lambda s: s["end"])) + 1, F.length(whole))
    clean = F.when(F.col("live").isNull(), whole).otherwise(F.array_join(F.concat(kept, F.array(rest)), "[SECRET]"))
    redacted = attach_by_document(searched, live)
    return redacted.select(*[(clean if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with those that only few owners have told apart."""
    return scan_secrets(load(spark, data_dir, "documents"))
