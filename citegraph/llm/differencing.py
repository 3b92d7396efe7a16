"""Packing token runs into full sequences by multiway differencing.

A task packs its documents block by block, so nothing is shuffled and no
task holds more than a block. In a block, documents give off full sequences
of their own. What is left of them is partitioned into windows by
Karmarkar-Karp differencing, without cutting anything: the two partial
partitions that are least balanced are merged again and again, heavy windows
of one with light windows of the other. The number of windows rises until
none is over capacity. They are then nearly equal, and a few per cent short
of full. Tokens of a few sequences, first of those that hold a part of a
longer document, fill these gaps. What remains, less than a sequence, goes
on to the next block; after the last one it is cut at powers of two, which
need no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from citegraph.llm.byte_tokens import byte_tokens

#: Documents, and tokens, after which a block is closed.
BLOCK_DOCUMENTS, BLOCK_TOKENS = 512, 4_000_000


def differenced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Assign each size to one of ``windows`` windows so that the sums are nearly equal.

    A partial partition is the falling list of its windows' sums; windows it
    lacks are empty. Merges are recorded, and windows named from the last
    merge back to the single sizes.
    """
    n = len(sizes)
    heap = [(-int(s), i, np.array([s])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, i, a), (_, j, b) = heapq.heappop(heap), heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        own, rest = len(a) - shared, len(b) - shared
        sums = np.concatenate([a[:own], a[own:] + b[rest:][::-1], b[:rest]])
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        if len(sums) == windows:
            sums = sums - sums[-1]
        merges.append((i, j, own, shared, order))
        heapq.heappush(heap, (-int(sums[0]), n + len(merges) - 1, sums))
    names = {heap[0][1]: np.arange(windows)} if n else {}
    found = np.zeros(n, np.int64)
    for at in range(len(merges) - 1, -1, -1):
        i, j, own, shared, order = merges[at]
        name = np.empty(len(order), np.int64)
        name[order] = names.pop(n + at)[: len(order)]
        names[i] = name[: own + shared]
        names[j] = np.concatenate([name[own + shared :], name[own : own + shared][::-1]])
    for i, name in names.items():
        found[i] = name[0]
    return found


def equal_windows(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Window of each size, and the number of windows: the first one tried at which none is over capacity."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        found = differenced(sizes, windows)
        most = int(np.bincount(found, sizes, 1).max()) if len(sizes) else 0
        if most <= capacity:
            return found, windows
        windows += max(1, windows * (most - capacity) // (3 * capacity))


def pack_runs(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Cut runs of tokens and put them into sequences: ``run, start, length, sequence, offset`` of each piece.

    All sequences are full. Pieces that would need one more, which is not
    full, have the sequence -1 and offsets that go on from piece to piece.
    """
    full = lengths // capacity
    rest = lengths - full * capacity
    some = np.flatnonzero(rest)
    window, windows = equal_windows(rest[some], capacity)
    # Pieces so far: full ones, each a sequence of its own after the windows, and the rests of runs.
    at = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)
    run = np.concatenate([np.repeat(np.arange(len(lengths)), full), some])
    start = np.concatenate([at * capacity, full[some] * capacity])
    length = np.concatenate([np.full(len(at), capacity), rest[some]])
    sequence = np.concatenate([windows + np.arange(len(at)), window])
    fill = np.bincount(sequence, length, windows + len(at)).astype(np.int64)

    # As many sequences stay as there are tokens for; the others' tokens fill the gaps in these.
    whole = int(lengths.sum()) // capacity
    by_worth = np.concatenate([np.argsort(-fill[:windows], kind="stable"), np.arange(windows, len(fill))])
    if len(at) < len(fill) - whole:
        by_worth = np.concatenate([np.arange(windows, len(fill)), by_worth[:windows]])
    stays = np.zeros(len(fill), bool)
    stays[by_worth[:whole]] = True
    new_name = np.cumsum(stays) - 1
    kept = stays[sequence]
    order = np.lexsort((run[kept], sequence[kept]))
    k_run, k_start, k_length, k_sequence = (x[kept][order] for x in (run, start, length, sequence))
    before = np.cumsum(k_length) - k_length
    first = np.concatenate([[True], k_sequence[1:] != k_sequence[:-1]])[: len(k_sequence)]
    k_offset = before - np.repeat(before[first], np.diff(np.append(np.flatnonzero(first), len(k_sequence))))

    gaps = capacity - fill[stays]
    f_run, f_start, f_length = run[~kept], start[~kept], length[~kept]
    ends, gap_ends = np.cumsum(f_length), np.cumsum(gaps)
    cuts = np.union1d(ends, gap_ends[gaps > 0]).astype(np.int64)
    begins = np.concatenate([[0], cuts[:-1]]).astype(np.int64)[: len(cuts)]
    piece = np.searchsorted(ends, begins, side="right")
    gap = np.searchsorted(gap_ends, begins, side="right")
    left = gap == len(gaps)
    gap_start = np.concatenate([gap_ends - gaps, gap_ends[-1:] if len(gaps) else [0]])
    f_offset = begins - gap_start[gap] + np.append(fill[stays], 0)[gap]
    return (
        np.concatenate([k_run, f_run[piece]]),
        np.concatenate([k_start, f_start[piece] + begins - (ends - f_length)[piece]]),
        np.concatenate([k_length, cuts - begins]),
        np.concatenate([new_name[k_sequence], np.where(left, -1, gap)]),
        np.concatenate([k_offset, f_offset]),
    )


def cut_at_powers(lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same pieces of runs that need less than one sequence, in sequences as long as powers of two."""
    total = int(lengths.sum())
    sizes = np.array([1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1], np.int64)
    ends, room_ends = np.cumsum(lengths), np.cumsum(sizes)
    cuts = np.union1d(ends, room_ends).astype(np.int64)
    begins = np.concatenate([[0], cuts[:-1]]).astype(np.int64)[: len(cuts)]
    run, sequence = (np.searchsorted(x, begins, side="right") for x in (ends, room_ends))
    return run, begins - (ends - lengths)[run], cuts - begins, sequence, begins - (room_ends - sizes)[sequence]


def pack_by_differencing(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``max_tokens``, a power of two, without padding.

    Returns one row per piece: ``doc_id, start, length, doc_tokens,
    sequence_id, offset`` and ``ids``, the piece's token ids as little-endian
    32-bit numbers. A document is the ids of its text followed by ``end_id``;
    a null or empty text is ``end_id`` alone. ``start`` counts the ids of the
    document before the piece. Every row is packed, also those that repeat an
    id or have none. No rows give no pieces. Shorter sequences than
    ``max_tokens`` are as long as a power of two, and there are at most a few
    a task. The vocabulary's file must lie at ``tokenizer_path`` on every
    executor.
    """
    if max_tokens & (max_tokens - 1) or max_tokens < 1:
        raise ValueError("max_tokens must be a power of two")
    id_type = docs.schema[id_col].dataType
    arrow_id = to_arrow_type(id_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokens(tokenizer_path).encode
        next_id = TaskContext.get().partitionId() << 40
        # Runs of tokens not packed yet: id of the document, start in it, its length, and the tokens.
        runs: list[tuple] = []

        def rows(which, start, length, sequence, offset) -> pa.RecordBatch:
            data = b"".join(runs[r][3][s : s + n].data for r, s, n in zip(which.tolist(), start.tolist(), length.tolist()))
            ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            firsts, totals = (np.array([r[c] for r in runs], np.int64) for c in (1, 2))
            columns = [
                pa.array([runs[r][0] for r in which], arrow_id),
                *(pa.array(x, pa.int64()) for x in (start + firsts[which], length, totals[which], sequence, offset)),
                pa.BinaryArray.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(ends), pa.py_buffer(data)]),
            ]
            return pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            )

        def packed() -> pa.RecordBatch:
            nonlocal next_id, runs
            pieces = pack_runs(np.array([len(r[3]) for r in runs], np.int64), max_tokens)
            over = pieces[3] < 0
            which, start, length, sequence, offset = (x[~over] for x in pieces)
            out = rows(which, start, length, sequence + next_id, offset)
            next_id += int(sequence.max(initial=-1)) + 1
            runs = [
                (runs[r][0], runs[r][1] + s, runs[r][2], runs[r][3][s : s + n])
                for r, s, n in zip(*(x[over].tolist() for x in pieces[:3]))
            ]
            return out

        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encode(text.as_buffer().to_pybytes().decode("utf-8", "replace")) if text.is_valid else []
                ids = np.array([*found, end_id], "<u4")
                runs.append((doc_id, 0, len(ids), ids))
                waiting += len(ids)
                if len(runs) >= BLOCK_DOCUMENTS or waiting >= BLOCK_TOKENS:
                    yield packed()
                    waiting = sum(len(r[3]) for r in runs)
        if runs:
            yield packed()
        if runs:
            which, start, length, sequence, offset = cut_at_powers(np.array([len(r[3]) for r in runs], np.int64))
            yield rows(which, start, length, sequence + next_id, offset)

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("data"))
    shape = f"doc_id {id_type.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long"
    return picked.mapInArrow(run, shape + ", ids binary")
