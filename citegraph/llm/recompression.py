"""Removal of long repeated passages, found by recompression.

Recompression shortens a text in rounds: runs of one symbol get a name,
then pairs of neighbouring symbols do. Names are hashes of what they stand
for, so every Spark task gives equal content the same name without a shared
dictionary. A symbol near the ends of a window may merge with something
outside; dropping it in each round leaves a core of symbols that depends on
the window's own words alone. Equal windows in any two documents so share
their core, and with it the three neighbouring symbols of least name, their
anchor.

Neighbouring windows mostly have one anchor, so documents are compared by
anchor with all the words around it at once. Only where these differ
between documents are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.llm.storage import stored
from citegraph.llm.texts import chunks

#: Rounds of naming before anchors are chosen; a symbol then stands for 2 to 3 words, an anchor for about 7.
ROUNDS = 3
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def named(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit name for each pair; the order of the pair counts."""
    x = (a ^ (a >> np.uint64(32))) * _A + b
    x = (x ^ (x >> np.uint64(29))) * _B
    return x ^ (x >> np.uint64(32))


def window_names(words: np.ndarray, window: int) -> np.ndarray:
    """A name for the ``window`` words from each position on, built from names of 1, 2, 4, ... words."""
    size, names = 1, words
    while 2 * size <= window:
        names = named(names[:-size], names[size:])
        size *= 2
    rest = window - size
    return named(names[: len(names) - rest], names[rest:]) if rest else names


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Position (in symbols) and name of every window's anchor; name 0 where a core is too short."""
    first = np.arange(len(words) - window + 1)
    end = first + window
    symbols = words
    for turn in range(ROUNDS):
        # Runs: the first and the last of a window may go on outside.
        begins = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        run = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(symbols))))
        first, end = run[np.minimum(first, len(run) - 1)] + 1, run[np.maximum(end, 1) - 1]
        length = np.diff(np.append(begins, len(symbols))).astype(np.uint64)
        symbols = np.where(length > 1, named(symbols[begins], length), symbols[begins])
        # Pairs: a left symbol merges with a right one that follows.
        right = (symbols >> np.uint64(40 + turn)) & np.uint64(1) == 1
        second = np.concatenate([[False], ~right[:-1] & right[1:]])
        place = np.cumsum(~second) - 1
        first = np.minimum(first, len(symbols) - 1)
        first = first + right[first]
        last = np.maximum(end - 1, 0)
        end = end - ~right[last]
        merged = np.append(second[1:], False)
        following = np.append(symbols[1:], np.uint64(0))
        symbols = np.where(merged, named(symbols, following), symbols)[~second]
        first, end = place[np.minimum(first, len(place) - 1)], np.where(end > first, place[np.maximum(end, 1) - 1] + 1, 0)
    count = end - first - 2
    name = np.zeros(len(first), np.uint64)
    at = np.full(len(first), -1)
    if len(symbols) < 3 or not (count > 0).any():
        return at, name
    triples = named(named(symbols[:-2], symbols[1:-1]), symbols[2:])
    # The leftmost least name within each core, from the least of 1, 2, 4, ... neighbours.
    least, size = np.arange(len(triples)), 1
    while size <= count.max():
        of = np.flatnonzero((count >= size) & (count < 2 * size))
        a, b = least[first[of]], least[first[of] + count[of] - size]
        at[of] = np.where(triples[b] < triples[a], b, a)
        if len(least) <= size:
            break
        a, b = least[:-size], least[size:]
        least = np.where(triples[b] < triples[a], b, a)
        size *= 2
    found = at >= 0
    name[found] = triples[at[found]]
    return at, name


def spans_of(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: ``anchor, content, first, windows``.

    ``content`` names all words of the run's windows. A window without an
    anchor is named by its own words; equal ones in a row make one run.
    """
    names = window_names(words, window)
    at, anchor = anchors(words, window)
    alone = at < 0
    anchor = np.where(alone, names, anchor)
    place = np.where(alone, -1, at)
    cuts = (place[1:] != place[:-1]) | (anchor[1:] != anchor[:-1])
    first = np.concatenate([[0], np.flatnonzero(cuts) + 1])
    count = np.diff(np.append(first, len(names)))
    # A run with an anchor is shorter than two windows, so its first and last window hold all its words.
    content = named(named(names[first], names[first + count - 1]), count.astype(np.uint64))
    return anchor[first], content, first, count


def _word_names(words: list[bytes]) -> np.ndarray:
    held = np.empty(len(words), object)
    held[:] = words
    return pd.util.hash_array(held, categorize=False)


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages of ``window`` words or more that a document with a smaller id has too.

    Returns ``doc_id, kept, n_words, n_removed``, one row per input row. Words
    are runs of anything but ASCII white space. A word goes if any window over
    it also starts in a document with a smaller id; all windows are judged on
    the input. ``kept`` holds the other words, joined by one space. Null and
    blank texts give an empty ``kept``. Rows with a null id keep all words and
    take none from others; rows with equal ids take none from each other. An
    empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(
        F.col(id_col).alias("doc_id"), F.hash(text_col).alias("text_key"), F.col(text_col).cast("binary").alias("data")
    )

    def find_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "data"):
                out = []
                for doc_id, key, data in zip(part["doc_id"], part["text_key"], part["data"]):
                    words = (data or b"").split()
                    if len(words) < window:
                        continue
                    anchor, content, first, count = spans_of(_word_names(words), window)
                    out.append(
                        pd.DataFrame(
                            {
                                "doc_id": doc_id, "text_key": key, "anchor": anchor.view(np.int64),
                                "content": content.view(np.int64), "first": first, "windows": count,
                            }
                        )
                    )
                if out:
                    yield pd.concat(out)

    shape = f"doc_id {kind}, text_key int, anchor long, content long, first int, windows int"
    spans = stored(keyed.where("doc_id IS NOT NULL").mapInPandas(find_spans, shape), "spans")
    shared = spans.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    spans = stored(spans.join(shared.select("anchor"), "anchor"), "shared-spans")

    # Equal spans: every document but the first one repeats all their words.
    contents = spans.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "text_key", "first", "windows")).alias("at"), F.max("doc_id").alias("last_doc")
    )
    contents = stored(contents, "contents")
    repeated = contents.where(F.col("at.doc_id") < F.col("last_doc"))
    whole = (
        spans.join(repeated.select("anchor", "content", F.col("at.doc_id").alias("least")), ["anchor", "content"])
        .where("doc_id > least")
        .select("doc_id", "text_key", F.col("first").alias("a"), (F.col("first") + F.col("windows") + window - 1).alias("b"))
    )

    # Spans of one anchor that differ may still share windows; one document stands for each content.
    mixed = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    by_document = (
        contents.join(mixed.select("anchor"), "anchor")
        .select("at.*", "anchor", "content")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("anchor", "content", "first", "windows")).alias("spans"))
    )

    def find_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "data"):
                for doc_id, key, data, own in zip(part["doc_id"], part["text_key"], part["data"], part["spans"]):
                    names = window_names(_word_names(data.split()), window).view(np.int64)
                    count = np.array([s["windows"] for s in own])
                    shift = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    yield pd.DataFrame(
                        {
                            "doc_id": doc_id, "text_key": key,
                            "anchor": np.repeat([s["anchor"] for s in own], count),
                            "content": np.repeat([s["content"] for s in own], count),
                            "shift": shift,
                            "name": names[np.repeat([s["first"] for s in own], count) + shift],
                        }
                    )

    shape = f"doc_id {kind}, text_key int, anchor long, content long, shift int, name long"
    located = keyed.repartition("doc_id", "text_key")  # the texts are shuffled once, for both joins
    windows = stored(located.join(by_document, ["doc_id", "text_key"]).mapInPandas(find_windows, shape), "windows")
    least = windows.groupBy("anchor", "name").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last_doc"))
    seen = (
        windows.join(least.where("least < last_doc"), ["anchor", "name"])
        .where("doc_id > least")
        .select("doc_id", "text_key", "anchor", "content", "shift")
        .distinct()
    )
    single = spans.join(seen, ["doc_id", "text_key", "anchor", "content"]).select(
        "doc_id", "text_key", (F.col("first") + F.col("shift")).alias("a"), (F.col("first") + F.col("shift") + window).alias("b")
    )
    covered = (
        whole.unionByName(single).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("a", "b")).alias("covered"))
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "data"):
                rows = []
                for doc_id, data, own in zip(part["doc_id"], part["data"], part["covered"]):
                    words = (data or b"").split()
                    total = len(words)
                    if own is not None:
                        change = np.zeros(total + 1, np.int64)
                        np.add.at(change, [s["a"] for s in own], 1)
                        np.add.at(change, [s["b"] for s in own], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    rows.append((doc_id, b" ".join(words), total, total - len(words)))
                frame = pd.DataFrame(rows, columns=["doc_id", "kept", "n_words", "n_removed"])
                yield frame.astype({"doc_id": part["doc_id"].dtype})

    done = located.join(covered, ["doc_id", "text_key"], "left").select("doc_id", "data", "covered")
    result = done.mapInPandas(remove, f"doc_id {kind}, kept binary, n_words long, n_removed long")
    return result.withColumn("kept", F.col("kept").cast("string"))
