"""Packing documents into training sequences of one length, with next to no padding.

Documents are cut into token ids in Spark tasks, and each task packs what it
reads in blocks of about a million tokens, so nothing is shuffled and memory is
bounded by a block, or by one text where that is longer.

Within a block, long documents first fill whole sequences.  Their tails and the
short documents are shared out over windows by Karmarkar-Karp differencing:
every partial partition of documents into windows has an imbalance, and the two
with the largest are merged so that the fullest windows of one meet the emptiest
of the other.  The windows come out near-equal; if one exceeds the sequence
length, the partition is made anew with more windows.  The small gaps left are
filled by dissolving the emptiest windows into slices, which costs about one cut
a sequence.  The last tokens of a block form sequences whose lengths are powers
of two, which need no padding either.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.tables import load

CAPACITY = 2048
#: Id that ends every document.
END_ID = 1
#: Tokens packed together; a block closes with the document that reaches it.
BLOCK_TOKENS = 1_000_000
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary splits text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def load_tokenizer(folder: str) -> Callable[[str], np.ndarray]:
    """Encoder of a text into the ids of the byte-level vocabulary in ``folder``."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {"<|endoftext|>": len(ranks)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def share_out(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """(window of each item, sum of each window): near-equal sums by differencing.

    A partial partition is kept as its non-empty windows, fullest first.  Merging
    two hangs the windows of one below those of the other, so that an item finds
    its window by following the links at the end.
    """
    order = np.argsort(-sizes, kind="stable")
    link = np.arange(len(sizes))
    turn = itertools.count()  # settles ties between equal imbalances

    def partial(sums: np.ndarray, slots: np.ndarray):
        fullest_first = np.argsort(-sums, kind="stable")
        sums, slots = sums[fullest_first], slots[fullest_first]
        imbalance = sums[0] - (sums[-1] if len(sums) == windows else 0)
        return -int(imbalance), next(turn), sums, slots

    # The largest items always meet in one partition before any two share a window.
    heap = [partial(sizes[order[:windows]], order[:windows])]
    heap += [(-int(sizes[i]), next(turn), sizes[i : i + 1], np.array([i])) for i in order[windows:]]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a, a_slots = heapq.heappop(heap)
        _, _, b, b_slots = heapq.heappop(heap)
        alone_a, alone_b = min(len(a), windows - len(b)), min(len(b), windows - len(a))
        # What exceeds the windows is paired, the emptier end of one against that of the other.
        link[b_slots[alone_b:][::-1]] = a_slots[alone_a:]
        sums = np.concatenate([a[:alone_a], a[alone_a:] + b[alone_b:][::-1], b[:alone_b]])
        heapq.heappush(heap, partial(sums, np.concatenate([a_slots, b_slots[:alone_b]])))
    while not np.array_equal(link, link[link]):
        link = link[link]
    _, _, sums, slots = heap[0]
    number = np.empty(len(sizes), dtype=np.int64)
    number[slots] = np.arange(len(slots))
    return number[link], sums


def pack_block(sizes: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, int]:
    """Pieces (item, start, length, sequence, offset) of items of the given sizes, and the number of sequences."""
    whole, tails = np.divmod(sizes, capacity)
    item = np.repeat(np.arange(len(sizes)), whole)
    nth = np.arange(len(item)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.full(len(item), capacity)
    pieces = [np.stack([item, nth * capacity, full, np.arange(len(item)), 0 * full])]
    used = len(item)

    short = np.flatnonzero(tails)
    if len(short):
        lengths, starts, total = tails[short], (whole * capacity)[short], int(tails.sum())
        windows = -(-total // capacity)
        window, sums = share_out(lengths, windows)
        while sums.max() > capacity:
            windows += 1 + windows // 100
            window, sums = share_out(lengths, windows)

        # The fullest windows stay, as many as the tokens can fill; the others are dissolved.
        kept = total // capacity
        by_window = np.argsort(window, kind="stable")
        by_window, loose = by_window[window[by_window] < kept], by_window[window[by_window] >= kept]
        before = np.cumsum(lengths[by_window]) - lengths[by_window]
        offset = before - (np.cumsum(sums[:kept]) - sums[:kept])[window[by_window]]
        pieces.append(np.stack([short[by_window], starts[by_window], lengths[by_window], used + window[by_window], offset]))

        # Loose tokens, laid end to end, fill the gaps and then sequences of a power of two.
        rest = total % capacity
        powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        room = np.concatenate([capacity - sums[:kept], np.array(powers, dtype=np.int64)])
        taken = np.concatenate([sums[:kept], np.zeros(len(powers), dtype=np.int64)])
        item_ends, room_ends = np.cumsum(lengths[loose]), np.cumsum(room)
        ends = np.union1d(item_ends, room_ends[room > 0])
        begins = np.concatenate([[0], ends])[:-1].astype(np.int64)
        of_item, of_room = (np.searchsorted(e, begins, side="right") for e in (item_ends, room_ends))
        into_item = begins - (item_ends - lengths[loose])[of_item]
        into_room = begins - (room_ends - room)[of_room]
        source = loose[of_item]
        pieces.append(
            np.stack([short[source], starts[source] + into_item, ends - begins, used + of_room, taken[of_room] + into_room])
        )
        used += len(room)
    return np.concatenate(pieces, axis=1), used


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Every document's token ids as pieces of sequences of at most ``capacity`` tokens.

    One row per piece: ``ids`` (little-endian 32-bit) are the document's tokens
    from ``start`` on, and stand from ``offset`` on in sequence ``sequence_id``.
    ``doc_tokens`` counts the document's ids with the one that ends it.

    A null or empty text is that single id.  Repeated rows and ids are packed
    row by row; an empty table gives no pieces; further columns are ignored.
    Sequences are numbered within the task that fills them, so pass a table
    that a repeated task reads in the same order, such as a scan.
    ``tokenizer_dir`` must exist on the executors; by default it is what
    ``TOKENIZER_DIR`` names there.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        next_id = TaskContext.get().partitionId() << 33
        end = np.array([END_ID], dtype=np.uint32)
        ids, tokens, n_tokens = [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal next_id
            sizes = np.array([len(t) for t in tokens], dtype=np.int64)
            (item, start, length, sequence, offset), used = pack_block(sizes, capacity)
            cut = [tokens[i][s : s + n].tobytes() for i, s, n in zip(item, start, length)]
            doc_ids = pa.array(ids, pa.int64()).take(pa.array(item))
            columns = [doc_ids, start, length, pa.array(cut, pa.binary()), sizes[item], sequence + next_id, offset]
            next_id += used
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                tokens.append(np.concatenate([encode(text.as_py() or ""), end]).astype("<u4", copy=False))
                n_tokens += len(tokens[-1])
                if n_tokens >= block_tokens:
                    yield close()
                    ids, tokens, n_tokens = [], [], 0
        if tokens:
            yield close()

    names = [column.split()[0] for column in PIECES.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids): the packed sequences, their pieces joined in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # one sequence long at most
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids"),
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of every document stands in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(load(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
