"""License notices in documents.

Two searches run side by side.  Fixed phrases ("mit license") are located word
by word.  Notices in other wordings are found by an exact set-similarity join
between blocks of every document and a set of notice templates: a block
matches a template when it holds at least ``containment`` of the template's
distinct words.  Each line is a block, and so is each line with the words that
follow it, as many as the longest template has; of these only the words as near
to the line's end as the template is long are compared.  A notice is so found
however it is wrapped.

The join orders words by how few lines of the corpus hold them, rarest first.
Of a template that must share ``need`` words with a block, one of the first
``size - need + 1`` words must then be in the block (prefix filter), the block
must hold ``need`` template words at all (length filter), and enough words must
follow the first shared one on both sides (positional filter).  Only blocks that
pass are compared in full, so no match is missed.

Everything is built-in column functions; the only data sent to every task is
the template set, which is a parameter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.tables import load, lower_ascii, row_key

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

# Opening words of common license notices, with the label each stands for.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
)

#: In a long line, a notice's words count only where they stand within so many words.
NEAR_WORDS = 60


def _template_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def _block_words(docs: DataFrame, text: str, words: list[str], following: int = 0) -> DataFrame:
    """Every line's template words, in the order of ``words``.

    With ``following``, the same for each line joined with so many words after it.
    """
    lowered = lower_ascii(text)
    blocks = F.split(lowered, "\n")
    if following:
        after = F.regexp_extract_all(lowered, F.lit(rf"\n(?=((?:{NOT_WORD[:-1]}*+{WORD}+){{0,{following}}}+))"), 1)
        joined = F.zip_with(F.slice(blocks, 1, F.size(after)), after, lambda line, more: F.concat(line, F.lit("\n"), more))
        blocks = F.concat(blocks, joined)
    lines = docs.select(row_key(text).alias("key"), F.explode(blocks).alias("block"))
    return lines.select("key", "block", F.array_intersect(_strings(words), F.split("block", NOT_WORD)).alias("held"))


def _words_near_break(block: Column, length: Column) -> Column:
    """The last ``length`` words before a block's first line break and as many after it."""
    line = F.substring_index(block, "\n", 1)
    before = F.slice(F.reverse(F.split(line, NOT_WORD)), F.lit(1), length)
    return F.concat(before, F.slice(F.split(F.substring(block, F.length(line) + 2, F.length(block)), NOT_WORD), F.lit(1), length))


def _most_shared(words: Column, template: Column, span: Column) -> Column:
    """Most template words within any ``span`` words; a stretch is tried from each template word on."""
    starts = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(template, w), i + 1)), lambda i: i.isNotNull())
    return F.array_max(F.transform(starts, lambda start: F.size(F.array_intersect(template, F.slice(words, start, span)))))


def notice_matches(
    docs: DataFrame,
    text: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    containment: float = 0.9,
) -> DataFrame:
    """(key, label, share) of every template that a block of a document contains."""
    lengths = [len(_template_words(t)) for _, t in templates]
    sets = [(label, sorted(set(_template_words(t)))) for label, t in templates]
    need = {i: math.ceil(containment * len(w) - 1e-9) for i, (_, w) in enumerate(sets)}
    fewest = min(need.values())
    vocabulary = sorted({w for _, words in sets for w in words})

    # Lines that hold each template word; one row per template word reaches the driver.
    counts = dict(
        _block_words(docs, text, vocabulary)
        .select(F.explode("held").alias("word")).groupBy("word").count().collect()
    )
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    ordered = sorted(vocabulary, key=rank.get)

    prefixes = []
    for i, (label, words) in enumerate(sets):
        words = sorted(words, key=rank.get)
        for at, word in enumerate(words[: len(words) - need[i] + 1]):
            prefixes.append(F.struct(
                F.lit(word).alias("word"), F.lit(at).alias("template_at"), F.lit(label).alias("label"),
                F.lit(need[i]).alias("need"), F.lit(lengths[i]).alias("length"), _strings(words).alias("template"),
            ))
    index = docs.sparkSession.range(1).select(F.inline(F.array(*prefixes)))
    rare_words = sorted({w for i, (_, ws) in enumerate(sets)
                         for w in sorted(ws, key=rank.get)[: len(ws) - need[i] + 1]})
    rare = _strings(rare_words)
    any_rare = rf"(?<!{WORD[:-1]})(?:{'|'.join(rare_words)})(?!{WORD[:-1]})"
    # Most documents hold none of these words, which is quicker to see than to split them.
    possible = docs.where(F.rlike(lower_ascii(text), F.lit(any_rare)))

    candidates = (
        _block_words(possible, text, ordered, max(lengths))
        .where((F.size("held") >= fewest) & F.arrays_overlap("held", rare))
        .select("key", "block", "held", F.posexplode("held").alias("held_at", "word"))
        .join(F.broadcast(index), "word")
        .where(F.size("held") >= F.col("need"))
        .where(F.least(F.size("template") - F.col("template_at"), F.size("held") - F.col("held_at")) >= F.col("need"))
    )
    # A notice's words stand together, however long the line they are in.
    template, length = F.col("template"), F.col("length")
    shared = F.when(
        F.contains("block", F.lit("\n")), F.size(F.array_intersect(template, _words_near_break(F.col("block"), length)))
    ).otherwise(_most_shared(F.split("block", NOT_WORD), template, F.greatest(2 * length, F.lit(NEAR_WORDS))))
    return (
        candidates.where(F.size(F.array_intersect("template", "held")) >= F.col("need"))
        .where(shared >= F.col("need"))
        .select("key", "label", (shared / F.size("template")).alias("share"))
    )


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(docs: DataFrame, text: str = "text", phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """Word count of each document and where the fixed phrases stand in it.

    The words are laid out with one space before and after each, so the words
    before a phrase are counted as the spaces before it.
    """
    laid = docs.select(
        "doc_id", row_key(text).alias("key"),
        F.concat(F.lit(" "), F.trim(F.regexp_replace(lower_ascii(text), NOT_WORD, " ")), F.lit(" ")).alias("laid"),
    ).withColumn("n_words", F.when(F.col("laid") == "  ", F.lit(0)).otherwise(_spaces(F.col("laid")) - 1).cast("long"))
    places = []
    for phrase, label in phrases:
        pieces = F.split("laid", f" {phrase}(?= )", -1)
        places.append(F.when(
            F.contains("laid", F.lit(f" {phrase} ")),
            F.struct(
                F.lit(label).alias("label"),
                (F.size(pieces) - 1).cast("long").alias("n"),
                _spaces(F.element_at(pieces, 1)).alias("first"),
                (F.col("n_words") - _spaces(F.element_at(pieces, -1)) + 1 - len(phrase.split())).alias("last"),
            ),
        ))
    found = F.filter(F.array(*places), lambda p: p.isNotNull())
    return laid.select("doc_id", "key", "n_words", found.alias("found")).select(
        "doc_id", "key", "n_words",
        F.aggregate("found", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("found", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("found", lambda p: p["last"])).alias("last_word"),
        F.transform("found", lambda p: p["label"]).alias("phrase_labels"),
    )


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    containment: float = 0.9,
) -> DataFrame:
    """One row per document with its license labels.

    ``n_words`` counts the words; ``n_base``, ``first_word`` and ``last_word``
    tell how often, first and last (in words from 0, null if never) a fixed
    phrase stands in the text.  ``base_labels`` are the phrases' labels,
    ``labels`` adds those of matching notices; both are distinct, sorted and
    comma-joined, empty if there are none.  ``score`` is 1 for a phrase, else
    the best share of a notice found, else 0.  Null and empty texts have no
    words and no labels; repeated rows each get their own result.
    """
    notices = (
        notice_matches(docs, text, templates, containment)
        .groupBy("key").agg(F.collect_set("label").alias("notice_labels"), F.max("share").alias("share"))
    )
    places = phrase_places(docs, text, phrases).alias("p")
    joined = places.join(
        notices.alias("n"),
        F.col("p.key.id").eqNullSafe(F.col("n.key.id")) & (F.col("p.key.text_hash") == F.col("n.key.text_hash")),
        "left",
    )
    none = F.array().cast("array<string>")
    joined_labels = F.array_union("phrase_labels", F.coalesce("notice_labels", none))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("phrase_labels")), ",").alias("base_labels"),
        F.array_join(F.array_sort(joined_labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, to keep or drop text by its terms of use."""
    return scan_licenses(load(spark, data_dir, "documents"))
