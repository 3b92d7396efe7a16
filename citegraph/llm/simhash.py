"""Groups of near-duplicate texts by SimHash, with an index on byte positions.

Two 64-bit fingerprints that differ in at most three bits differ in at most
three of their eight bytes, so at least five bytes agree in place. Any five
of eight positions hold three positions of one half, so the index lists
fingerprints under the value of each three positions of a half: eight keys
of 24 bits, long enough to keep lists short, and no near pair is missed.
Within a list, the shared positional bytes of a pair are counted; pairs
that reach the guaranteed minimum are verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.llm.components import connected_components
from citegraph.llm.storage import stored
from citegraph.llm.texts import chunks

BYTES = 8
#: Distinct fingerprints of one index list that are compared at a time.
BLOCK = 4096
#: Index rows that one call of the pair search receives, about.
ROWS_PER_CALL = 50_000
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of one text.

    A-Z are lower-cased. Shingles of ``shingle_words`` words, joined by one
    space and repeats included, are hashed by XXH64; a bit is set when more
    than half the hashes have it. A shorter text is one shingle. A text
    without words, or null, has fingerprint 0.
    """
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    last = shingle_words - 1
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][last:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts, ends)), np.uint64, len(ends)
    )
    # Eight bits at a time are summed in the eight bytes of a word, at most 255 rows before they could overflow.
    cuts = np.arange(0, len(hashes), 255)
    votes = np.zeros((8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        votes[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits((2 * votes > len(hashes)).ravel(), bitorder="little").view(np.uint64)[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every row as a signed 64-bit number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "data"):
                bits = [fingerprint(t, shingle_words, seed) for t in part["data"]]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"], "bits": np.array(bits, np.uint64).view(np.int64)}
                )

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("data"))
    return picked.mapInPandas(run, f"doc_id {kind}, bits long")


def near_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a list which chains of near pairs connect.

    Each fingerprint is compared with those not yet reached, so a dense group
    costs about one comparison per member, and gives one link per member.
    """
    least = BYTES - max_bits
    rest, left, right = np.arange(len(bits)), [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            differing = bits[rest] ^ bits[at]
            shared = (differing[:, None].view(np.uint8) == 0).sum(axis=1)
            near = np.flatnonzero(shared >= least)
            near = near[np.bitwise_count(differing[near]) <= max_bits]
            if len(near):
                found = rest[near]
                left.append(np.full(len(found), at))
                right.append(found)
                queue.extend(found.tolist())
                rest = np.delete(rest, near)
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def _links_of_call(pdf: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    pdf = pdf.sort_values(["position", "value", "pair"], kind="stable")
    keys = pdf[["position", "value", "pair"]].to_numpy()
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    bits, out = pdf["bits"].to_numpy().view(np.uint64), []
    for a, b in zip([0, *cuts], [*cuts, len(bits)]):
        left, right = near_links(bits[a:b], max_bits)
        if len(left):
            out.append((bits[a:b][left], bits[a:b][right]))
    a, b = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64),) * 2
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def linked_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` joining all distinct fingerprints (``bits``) that chains of near pairs connect.

    Up to three bits may differ. A list longer than ``BLOCK`` is cut into
    blocks, and every pair of its blocks is compared in a call of its own.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees a shared key for up to 3 differing bits")
    triples = [t for half in (range(0, 4), range(4, 8)) for t in combinations(half, 3)]
    masks = [sum(0xFF << (8 * p) for p in t) for t in triples]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    entries = distinct.select(
        "bits",
        F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("position", "value"),
    )
    lists = entries.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = entries.join(lists, ["position", "value"]).withColumn(
        "blocks", F.ceil(F.col("n") / F.lit(BLOCK)).cast("int")
    )
    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    paired = shared.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    paired = paired.select(
        "position", "value", "bits",
        (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("pair"),
    )
    paired = stored(paired, "byte-index")
    calls = max(1, paired.count() // ROWS_PER_CALL)
    return (
        paired.groupBy(F.pmod(F.xxhash64("position", "value", "pair"), F.lit(calls)).alias("call"))
        .applyInPandas(
            lambda pdf: _links_of_call(pdf.drop(columns="call", errors="ignore"), max_bits), "a long, b long"
        )
        .distinct()
    )


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
    seed: int = 42,
) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per input row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable by links, the row's own
    included. Equal texts share a fingerprint. Texts without words and null
    texts have fingerprint zero and are linked like any other. Null ids never
    become a ``component_id`` unless a group has no other. An empty table
    gives an empty result.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words, seed), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(distinct, max_bits))
    placed = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
