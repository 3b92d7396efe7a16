"""Packing tokenised documents into sequences of fixed length by patterns.

Only the histogram of lengths reaches the driver: at most one number per
token length. Patterns of two or three lengths that fill a sequence exactly
are fitted to it by non-negative least squares and rounded down; what is
left over is packed by best fit, again on counts. Each document then looks
up its place by its length and its rank among documents of that length.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice
from unicodedata import normalize

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citegraph.llm.byte_tokens import LETTERS
from citegraph.llm.running_totals import running_total, unit_hash
from citegraph.llm.storage import stored
from citegraph.llm.texts import chunks

#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 500_000
#: Bytes of text tokenised at a time.
CHUNK = 1_000_000

_LETTERS, _MARKS = np.zeros(256, bool), np.zeros(256, bool)
_LETTERS[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = True
_MARKS[list(b".,:;!?*%$&#|")] = True


def _word_list(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with marks that follow a letter as words of their own.

    The tokenizer cuts there anyway and ignores case, so the ids are the same
    and far fewer words are distinct. A text that may hold special tokens,
    which look like ``<|name|>``, is left as it is.
    """
    if b"<|" not in text:
        text = text.lower()
        seen = np.frombuffer(text, np.uint8)
        cuts = np.flatnonzero(_LETTERS[seen[:-1]] & _MARKS[seen[1:]]) + 1
        text = np.insert(seen, cuts, 32).tobytes()
    return text.split()


#: How the vocabulary's own splitter cuts a word before merging bytes.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _fast_encoder(path: str) -> Callable[[str], list[int]]:
    """Encode pieces that each end with a blank, which stands for the mark of a word's end.

    Tokens that end a word have ids below those of merged tokens, so the
    blank joins the last byte first.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    ranks = {}
    for token, i in content["model"]["vocab"].items():
        if token not in special:
            word = token.removesuffix("</w>")
            ranks[bytes(LETTERS[x] for x in word) + b" " * (word != token)] = i
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class WordTokens:
    """Token ids of texts, for tokenizers that ignore case and white space and part letters from marks.

    Each distinct word is tokenised once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives every core a task
        self.tokenizer = Tokenizer.from_file(path)
        self.uses, self.fast = np.zeros(0, np.int64), _fast_encoder(path)
        self.forget()

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word; special tokens and rare characters, which libraries treat unlike, take the slow way."""
        if "<|" in word or "Σ" in word or not word.isprintable():
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return self.fast(" ".join(PIECE.findall(normalize("NFC", word).lower())) + " ")

    def forget(self, kept: int = 0) -> None:
        """Forget all words but the ``kept`` most frequent ones."""
        frequent = np.argsort(-self.uses, kind="stable")[:kept] if kept else np.zeros(0, np.int64)
        words = list(self.index) if kept else []
        self.index = defaultdict(count().__next__)  # a new word gets the next number
        for at in frequent.tolist():
            self.index[words[at]]
        self.ids = self._ids_of(frequent) if kept else np.zeros(0, np.uint32)
        self.lengths = self.lengths[frequent] if kept else np.zeros(0, np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.uses = np.zeros(len(frequent), np.int64)

    def learn(self, words: list[bytes]) -> None:
        found = [self.word_ids(w.decode("utf-8")) for w in words]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def _ids_of(self, at: np.ndarray) -> np.ndarray:
        """The ids of the numbered words, one after another."""
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        spread = np.repeat(self.starts[at] - (ends - lengths), lengths)
        return self.ids[spread + np.arange(len(spread))]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.index) > REMEMBERED_WORDS:
            self.forget(REMEMBERED_WORDS // 4)
        known = len(self.index)
        number = self.index.__getitem__
        split = [_word_list(t) for t in texts]
        numbers = [np.fromiter(map(number, words), np.int64, len(words)) for words in split]
        new = list(islice(reversed(self.index), len(self.index) - known))[::-1]
        self.learn(new)
        for at in numbers:
            np.add.at(self.uses, at, 1)
        return [self._ids_of(at) for at in numbers]


_loaded: dict[str, WordTokens] = {}


def tokenised_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """``doc_id, piece, start, length`` and, if asked for, ``ids``, as little-endian 32-bit numbers.

    A document is its token ids followed by ``end_id``; a null or blank text
    is ``end_id`` alone. Only documents longer than ``max_tokens`` are cut,
    into pieces of that length and a shorter last one. The tokenizer must
    ignore case, and cut at white space and between letters and marks; its
    file must lie at ``tokenizer_path`` on every executor.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_path not in _loaded:
            _loaded[tokenizer_path] = WordTokens(tokenizer_path)
        tokens = _loaded[tokenizer_path]
        for batch in batches:
            for part in chunks(batch, "data", CHUNK):
                rows = []
                encoded = tokens.encode([t or b"" for t in part["data"]])
                for doc_id, ids in zip(part["doc_id"], encoded):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                    for piece, start in enumerate(range(0, len(ids), max_tokens)):
                        own = ids[start : start + max_tokens]
                        row = (doc_id, piece, start, len(own))
                        rows.append((*row, own.tobytes()) if with_ids else row)
                names = ["doc_id", "piece", "start", "length", "ids"]
                frame = pd.DataFrame(rows, columns=names[: 4 + with_ids])
                yield frame.astype({"doc_id": part["doc_id"].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("data"))
    shape = f"doc_id {kind}, piece int, start long, length long"
    return picked.mapInPandas(run, shape + ", ids binary" * with_ids)


def full_patterns(size: int, grid: int = 64) -> np.ndarray:
    """Rows of three lengths, ascending, that fill ``size`` together; 0 stands for none.

    All pairs are listed, and of the triples those whose shortest length is a
    multiple of ``grid``, which keeps the number of patterns near ``6 * size``.
    """
    half = np.arange(1, size // 2 + 1)
    found = [np.stack([np.zeros_like(half), half, size - half], axis=1)]
    for least in range(grid, size // 3 + 1, grid):
        middle = np.arange(least, (size - least) // 2 + 1)
        found.append(np.stack([np.full_like(middle, least), middle, size - least - middle], axis=1))
    return np.concatenate(found)


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern whose lengths add up to ``counts`` best.

    Accelerated projected gradient descent. ``counts[n]`` is the number of
    pieces of length ``n``; ``counts[0]`` plays no part.
    """
    part = (patterns > 0).astype(float)
    size = len(counts)

    def add_up(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (part * x[:, None]).ravel(), size)

    # The largest eigenvalue is at most the largest sum of a row of the normal matrix.
    uses = np.bincount(patterns.ravel(), part.ravel(), size)
    rate = 1.0 / max(1.0, (part * uses[patterns]).sum(axis=1).max())
    x = ahead = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(steps):
        short = counts - add_up(ahead)
        new = np.maximum(0.0, ahead + rate * (part * short[patterns]).sum(axis=1))
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        ahead, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    return x


def packing_plan(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Where the pieces of each length go: ``length, first_rank, repeats, first_sequence, offset``.

    Pieces ``first_rank`` to ``first_rank + repeats - 1`` of a length stand at
    ``offset`` in as many sequences, from ``first_sequence`` on.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, plan, sequences = np.zeros(size + 1, np.int64), [], 0

    def place(lengths: list[int], repeats: int) -> None:
        nonlocal sequences
        offset = 0
        for n in lengths:
            plan.append((n, int(used[n]), repeats, sequences, offset))
            used[n] += repeats
            left[n] -= repeats
            offset += n
        sequences += repeats

    if left[size]:
        place([size], int(left[size]))
    patterns = full_patterns(size)
    wanted = np.floor(fitted_repeats(patterns, left.astype(float))).astype(np.int64)
    for at in np.argsort(-wanted, kind="stable"):
        if not wanted[at]:
            break
        lengths = [int(n) for n in patterns[at] if n]
        repeats = min(int(wanted[at]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if repeats > 0:
            place(lengths, repeats)
    # Best fit for the rest: the longest piece left, then again and again the longest that still fits.
    while (there := np.flatnonzero(left)).size:
        lengths, room, free = [], size, left.copy()
        while there.size and there[0] <= room:
            n = int(there[np.searchsorted(there, room, side="right") - 1])
            lengths.append(n)
            free[n] -= 1
            room -= n
            there = there if free[n] else there[there != n]
        place(lengths, min(int(left[n]) // lengths.count(n) for n in set(lengths)))
    return pd.DataFrame(plan, columns=["length", "first_rank", "repeats", "first_sequence", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of at most ``max_tokens``.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``max_tokens``)
    and should be a stored table. Every piece gets a place of its own; in a
    sequence, pieces follow one another without gaps. No pieces give no rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, max_tokens)
    spark = pieces.sparkSession
    shape = "length long, first_rank long, repeats long, first_sequence long, offset long"
    slots = spark.createDataFrame(plan, shape)  # bounded by the number of patterns
    ranked = running_total(
        pieces.withColumn("_place", unit_hash("doc_id", "piece")).withColumn("_one", F.lit(1)),
        "length", "_place", ["doc_id", "piece"], "_one", "_rank", count=sum(counts.values()),
    ).withColumn("_rank", F.col("_rank") - 1)
    own = F.expr("_rank >= first_rank AND _rank < first_rank + repeats")
    joined = ranked.alias("p").join(F.broadcast(slots).alias("s"), (F.col("p.length") == F.col("s.length")) & own)
    return joined.select(
        *[F.col(f"p.{c}") for c in pieces.columns],
        (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("offset"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, with_ids: bool = False
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them; see the two steps above."""
    pieces = tokenised_pieces(docs, tokenizer_path, max_tokens, with_ids=with_ids)
    return pack_pieces(stored(pieces, "pieces"), max_tokens)
