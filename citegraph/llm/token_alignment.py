"""Which tokens of two tokenizers stand for one another in a corpus.

Both tokenizers cut the same bytes. Places where tokens of both end divide
a text into groups, and link the two tokens that end there. Most groups
hold one token of each, with the same bytes: a table made once from the two
vocabularies names the partner, so these links are counted in a vector as
long as the vocabulary. Only the other links are counted pair by pair.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citegraph.llm.byte_tokens import byte_tokens
from citegraph.llm.storage import stored
from citegraph.llm.texts import chunks

#: Bytes of text aligned at a time. A longer text is handled alone.
CHUNK = 1_000_000


def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal form of each id in a row of bytes with one byte to spare, and its length."""
    text = np.char.mod("%d", np.arange(size)).astype("S")
    width = text.dtype.itemsize
    table = np.zeros((size, width + 1), np.uint8)
    table[:, :width] = text.view(np.uint8).reshape(size, width)
    return table, np.char.str_len(text)


class Aligner:
    """A byte-level vocabulary (first) and a SentencePiece model (second), ready to align texts."""

    def __init__(self, first_path: str, second_path: str):
        self.first = byte_tokens(first_path)
        self.second = SentencePieceProcessor(model_file=second_path)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        single = [re.fullmatch("<0x([0-9A-F]{2})>", p) for p in pieces]
        self.second_bytes = [
            bytes([int(s[1], 16)]) if s else p.replace("▁", " ").encode() for s, p in zip(single, pieces)
        ]
        #: Second id with the same bytes as each first id, or -1.
        named = {b: i for i, b in reversed(list(enumerate(self.second_bytes)))}
        self.same = np.array([named.get(b, -1) for b in self.first.bytes_of], np.int64)
        self.sizes = [np.array([len(b) for b in x], np.int64) for x in (self.first.bytes_of, self.second_bytes)]
        self.digits = _digits(max(len(self.first.bytes_of), len(pieces)))

    def tokens(self, text: bytes | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none if either does not give the text back."""
        if not text:
            return [], []
        whole = text.decode("utf-8", "replace")
        first, second = self.first.plain(" " + whole), self.second.encode(whole)
        for ids, names in ((first, self.first.bytes_of), (second, self.second_bytes)):
            if b"".join(map(names.__getitem__, ids)) != b" " + text:
                return [], []
        return first, second

    def align(self, texts: list[bytes | None]) -> pd.DataFrame:
        """Sizes, digest and links of each text; see :func:`aligned_texts`."""
        found = [self.tokens(t) for t in texts]
        counts = [np.array([len(f[side]) for f in found]) for side in (0, 1)]
        ids = [np.fromiter((i for f in found for i in f[side]), np.int64, int(counts[side].sum())) for side in (0, 1)]
        ends = [np.cumsum(self.sizes[side][ids[side]]) for side in (0, 1)]
        # A token closes its group if a token of the other side ends at the same byte. Texts end at such bytes.
        closes = []
        for own, other in ((0, 1), (1, 0)):
            marks = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, bool)
            marks[ends[other]] = True
            closes.append(marks[ends[own]])
        last = [np.flatnonzero(c) for c in closes]
        a, b = ids[0][last[0]], ids[1][last[1]]
        alone = (np.diff(last[0], prepend=-1) == 1) & (np.diff(last[1], prepend=-1) == 1) & (self.same[a] == b)
        text_of = np.searchsorted(np.cumsum(counts[0]), last[0], side="right")
        return pd.DataFrame(
            {
                "n_a": counts[0],
                "n_b": counts[1],
                "n_groups": np.bincount(text_of, minlength=len(texts)),
                "groups_sha256": self._digests(ids, closes, last, counts),
                **dict(zip(("same", "same_n"), _counted(text_of[alone], a[alone], len(texts)))),
                **dict(zip(("pairs", "pairs_n"), _counted(text_of[~alone], (a << 32 | b)[~alone], len(texts)))),
            }
        )

    def _digests(self, ids, closes, last, counts) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        table, width = self.digits
        groups = [np.cumsum(c) - c for c in closes]
        # Tokens of the first side stand before those of the second in each group.
        before = [np.concatenate([[0], x + 1]) for x in last]
        places = [np.arange(len(ids[0])) + before[1][groups[0]], np.arange(len(ids[1])) + before[0][groups[1] + 1]]
        total = len(ids[0]) + len(ids[1])
        written, length = np.zeros((total, table.shape[1]), np.uint8), np.zeros(total, np.int64)
        for side, mark in ((0, b"|"), (1, b";")):
            rows = table[ids[side]]
            rows[np.arange(len(rows)), width[ids[side]]] = np.where(closes[side], mark[0], b","[0])
            written[places[side]] = rows
            length[places[side]] = width[ids[side]] + 1
        text = written[written > 0].tobytes()
        ends = np.concatenate([[0], np.cumsum(length)])[np.cumsum(counts[0] + counts[1])]
        begins = np.concatenate([[0], ends[:-1]])[: len(ends)]
        return [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(begins.tolist(), ends.tolist())]


def _counted(text_of: np.ndarray, values: np.ndarray, texts: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The distinct values of each text, and how often each occurs."""
    order = np.lexsort((values, text_of))
    text_of, values = text_of[order], values[order]
    new = np.flatnonzero(np.diff(values, prepend=-1).astype(bool) | np.diff(text_of, prepend=-1).astype(bool))
    times = np.diff(np.append(new, len(values)))
    cuts = np.searchsorted(text_of[new], np.arange(1, texts))
    return np.split(values[new], cuts), np.split(times, cuts)


@lru_cache(maxsize=2)
def _aligner(first_path: str, second_path: str) -> Aligner:
    return Aligner(first_path, second_path)


def aligned_texts(docs: DataFrame, first_path: str, second_path: str, id_col: str, text_col: str) -> DataFrame:
    """Per document ``doc_id, n_a, n_b, n_groups, groups_sha256`` and its links.

    ``same`` holds ids of the first tokenizer linked to their partner of the
    same bytes, ``pairs`` the other links, first id in the upper 32 bits;
    ``same_n`` and ``pairs_n`` tell how often each occurs.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(first_path, second_path)
        for batch in batches:
            for part in chunks(batch, "data", CHUNK):
                found = aligner.align(list(part["data"]))
                found.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield found.astype({"doc_id": part["doc_id"].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("data"))
    return picked.mapInPandas(
        run,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
        "same array<int>, same_n array<int>, pairs array<long>, pairs_n array<int>",
    )


def _partner_counts(links: DataFrame, size: int) -> np.ndarray:
    """How often each id of the first tokenizer is linked to its partner of the same bytes, in all texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids, times in zip(batch["same"], batch["same_n"]):
                total[ids] += times  # ids are distinct within a text
        there = np.flatnonzero(total)
        yield pd.DataFrame({"id": there, "n": total[there]})

    added = links.select("same", "same_n").mapInPandas(run, "id int, n long").groupBy("id").agg(F.sum("n"))
    out = np.zeros(size, np.int64)
    for i, n in added.collect():  # at most one row per id of the vocabulary
        out[i] = n
    return out


def align_tokenizers(
    docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over all texts; returns a table of documents and one of token pairs.

    ``first_path`` is a byte-level vocabulary, which gets a blank before each
    text, and ``second_path`` a SentencePiece model, which adds it itself.
    Names of special tokens in texts are plain text. A pair's ``n`` is the
    number of links between ``first_id`` and ``second_id`` in the corpus, and
    ``best`` tells whether no other first id has more links with that second
    id. Documents have ``doc_id, n_a, n_b, n_groups, n_links, n_best`` (links
    whose pair is best), ``count_sum`` (the sum of ``n`` over all links) and
    ``groups_sha256``. A text that is null or empty, or that a tokenizer does
    not give back byte by byte, has no tokens: its numbers are 0 and its
    digest is empty. Repeated rows count each time; an id may be null.
    Both files must lie at their paths on every executor.
    """
    spark = docs.sparkSession
    links = stored(
        aligned_texts(docs, first_path, second_path, id_col, text_col).withColumn("_row", F.monotonically_increasing_id()),
        "links",
    )
    same = _aligner(first_path, second_path).same
    partners = _partner_counts(links, len(same))
    used = np.flatnonzero(partners)
    regular = spark.createDataFrame(
        pd.DataFrame({"first_id": used, "second_id": same[used], "n": partners[used]}, dtype="int64"),
        "first_id long, second_id long, n long",
    )  # at most one row per id of the vocabulary
    pair = links.select("_row", F.explode(F.arrays_zip("pairs", "pairs_n")).alias("p")).select("_row", "p.pairs", "p.pairs_n")
    irregular = stored(pair.groupBy("pairs").agg(F.sum("pairs_n").alias("n")), "pairs").select(
        F.shiftright("pairs", 32).alias("first_id"),
        F.col("pairs").bitwiseAND((1 << 32) - 1).alias("second_id"),
        "n",
    )
    every = regular.unionByName(irregular)
    most = every.groupBy("second_id").agg(F.max("n").alias("most"))
    top = np.zeros(1 + max(int(same.max(initial=0)), most.agg(F.max("second_id")).first()[0] or 0), np.int64)
    for i, n in most.collect():  # at most one row per id of the vocabulary
        top[i] = n
    partner_best = (partners == top[same]) & (same >= 0)

    def regular_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = list(zip(batch["same"], batch["same_n"]))
            batch["n_best"] = np.array([times[partner_best[ids]].sum() for ids, times in both], np.int64)
            batch["count_sum"] = np.array([partners[ids] @ times.astype(np.int64) for ids, times in both], np.int64)
            yield batch.drop(columns=["same", "same_n"])

    kind = links.schema["doc_id"].dataType.simpleString()
    sizes = "_row long, n_a long, n_b long, n_groups long, groups_sha256 string"
    own = links.select("doc_id", *[c.split()[0] for c in sizes.split(", ")], "same", "same_n").mapInPandas(
        regular_sums, f"doc_id {kind}, {sizes}, n_best long, count_sum long"
    )
    pairs = every.join(F.broadcast(most), "second_id").select(
        "first_id", "second_id", "n", (F.col("n") == F.col("most")).alias("best")
    )
    # Counts were stored before this join, so Spark can split a pair that very many texts have.
    scored = irregular.join(F.broadcast(most), "second_id").select(
        F.shiftleft("first_id", 32).bitwiseOR(F.col("second_id")).alias("pairs"),
        "n",
        (F.col("n") == F.col("most")).cast("long").alias("_top"),
    )
    others = pair.join(scored, "pairs").groupBy("_row").agg(
        F.sum(F.col("pairs_n") * F.col("_top")).alias("_best"), F.sum(F.col("pairs_n") * F.col("n")).alias("_sum")
    )
    documents = own.join(others, "_row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
    return documents, pairs
