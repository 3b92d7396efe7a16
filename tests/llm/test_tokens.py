"""Packing by differencing and tokenizer alignment on small rows made up here, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from citegraph.llm.byte_tokens import byte_tokens
from citegraph.llm.differencing import differenced, equal_windows, pack_by_differencing, pack_runs
from citegraph.llm.token_alignment import Aligner, align_tokenizers

SHAPE = "doc_id long, text string, start string, n string, data int"


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Short and long texts of several scripts, repeated rows, null and empty texts, and columns with clashing names."""
    rng = random.Random(3)
    letters = ["e", "Été", "house", " ", "  ", "\n", "der", "42", "!?", "κόσμε", "世界", "😀", "don't", " "]
    texts = [" ".join(rng.choice(letters) for _ in range(rng.choice([1, 5, 80, 400]))) for _ in range(60)]
    texts += ["word " * 9000, "", None, None, " ", "a", "a", "<|endoftext|> is <s> plain", "\x00 odd \x85 blanks"]
    return [(i if i % 7 else None, t, "x", "y", 1) for i, t in enumerate(texts)] + [(1, "twice", "x", "y", 1)] * 2


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SHAPE)


def test_fast_encoder_gives_the_ids_of_the_tokenizers_library(rows):
    path = _file("byte_bpe_50k.json")
    plain, fast = Tokenizer.from_file(path), byte_tokens(path)
    for _, text, *_ in rows:
        if text is not None:
            assert fast.encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_differencing_balances_known_sizes():
    found = differenced(np.array([8, 7, 6, 5, 4]), 2)
    assert sorted(np.bincount(found, [8, 7, 6, 5, 4])) == [14, 16]  # the classic example of the method
    sizes = np.random.default_rng(1).integers(1, 1000, 400)
    sums = np.bincount(differenced(sizes, 20), sizes, 20)
    assert sums.max() - sums.min() < 10


def test_window_count_rises_until_none_is_over_capacity():
    found, windows = equal_windows(np.array([6, 6, 6, 6]), 10)
    assert windows == 4 and sorted(found) == [0, 1, 2, 3]
    assert equal_windows(np.array([], int), 10)[1] == 0


@pytest.mark.parametrize("seed", range(40))
def test_packed_runs_are_whole_and_sequences_full(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, rng.choice([3, 20, 200]), rng.integers(1, 40))
    covered, sequences = defaultdict(list), defaultdict(list)
    for run, start, length, sequence, offset in zip(*(x.tolist() for x in pack_runs(lengths, 16))):
        covered[run].append((start, length))
        sequences[sequence].append((offset, length))
    for run, total in enumerate(lengths):
        assert _joined(covered[run]) == total
    rest = _joined(sequences.pop(-1, []))
    assert rest == lengths.sum() % 16
    assert all(_joined(s) == 16 for s in sequences.values())


def _joined(spans: list[tuple[int, int]]) -> int:
    """Where the last span ends, if they follow one another without gaps from 0."""
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    return end


def test_packing_gives_every_document_back(spark, docs, rows):
    path = _file("byte_bpe_50k.json")
    found = pack_by_differencing(docs, path, max_tokens=256).collect()
    plain = Tokenizer.from_file(path)
    want = Counter(
        (i, np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t, *_ in rows
    )
    single = {i for (i, _), n in want.items() if i is not None and sum(m for (j, _), m in want.items() if j == i) == 1}
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length
        texts[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id in single:
        pieces = sorted(texts[doc_id])
        whole = b"".join(ids for _, ids, _ in pieces)
        assert want[doc_id, whole] == 1 and {n for *_, n in pieces} == {len(whole) // 4}
    assert sum(r.length for r in found) == sum(len(ids) // 4 * n for (_, ids), n in want.items())
    sizes = [_joined(s) for s in sequences.values()]
    assert all(n & (n - 1) == 0 and n <= 256 for n in sizes)  # nothing is padded
    assert pack_by_differencing(spark.createDataFrame([], SHAPE), path).count() == 0
    with pytest.raises(ValueError):
        pack_by_differencing(docs, path, max_tokens=1000)


def test_alignment_matches_a_walk_through_both_token_lists(spark, docs, rows):
    files = _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")
    aligner, plain = Aligner(*files), Tokenizer.from_file(files[0])
    plain.encode_special_tokens = True
    links, walked = Counter(), []
    for doc_id, text, *_ in rows:
        a = plain.encode(" " + text, add_special_tokens=False).ids if text else []
        b = aligner.second.encode(text) if text else []
        if b"".join(aligner.second_bytes[i] for i in b) != (" " + text if text else "").encode():
            a, b = [], []
        groups, ends = [([], [])], [0, 0]
        sides = [iter(a), iter(b)]
        sizes = aligner.first.bytes_of, aligner.second_bytes
        for _ in range(len(a) + len(b)):
            side = int(ends[0] > ends[1])
            token = next(sides[side])
            ends[side] += len(sizes[side][token])
            groups[-1][side].append(token)
            if ends[0] == ends[1]:
                groups.append(([], []))
        own = [(x[-1], y[-1]) for x, y in groups[:-1]]
        links.update(own)
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups[:-1])
        walked.append((doc_id, len(a), len(b), own, hashlib.sha256(text.encode()).hexdigest() if own else ""))
    top = defaultdict(int)
    for (_, b), n in links.items():
        top[b] = max(top[b], n)
    want = Counter(
        (i, a, b, len(own), len(own), sum(links[x] == top[x[1]] for x in own), sum(links[x] for x in own), digest)
        for i, a, b, own, digest in walked
    )
    documents, pairs = align_tokenizers(docs, *files)
    assert Counter(tuple(r) for r in documents.collect()) == want
    assert {(r.first_id, r.second_id): (r.n, r.best) for r in pairs.collect()} == {
        x: (n, n == top[x[1]]) for x, n in links.items()
    }
    empty = align_tokenizers(spark.createDataFrame([], SHAPE), *files)
    assert [t.count() for t in empty] == [0, 0]
