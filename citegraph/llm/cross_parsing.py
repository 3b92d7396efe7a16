"""Language identification by cross-parsing against samples of each language.

A text is cut greedily into the longest phrases that occur somewhere in a
language's sample. The fewer phrases it takes, the closer the text is to
that language. A suffix automaton of the sample accepts exactly its
substrings, so following its transitions finds the phrases in one pass.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citegraph.llm.running_totals import unit_hash
from citegraph.llm.texts import chunks

UNKNOWN = "und"
#: A text is parsed in runs of this many symbols side by side; a phrase ends where its run ends.
RUN = 2048


class Model(NamedTuple):
    """Automata of all languages in one sparse table, so that every letter met in training has a symbol.

    A state is a place in ``steps``. Its step by a symbol lies that many places
    on and holds the state it starts from, shifted by 32 bits, and the next one.
    ``begun[language, symbol]`` is the state after a new phrase's first symbol.
    """

    languages: list[str]
    alphabet: list[str]
    steps: np.ndarray
    begun: np.ndarray
    roots: np.ndarray
    scale: np.ndarray


@lru_cache(maxsize=2)
def symbol_codes(alphabet: tuple[str, ...]) -> np.ndarray:
    """Symbol of every code point: 0 for a gap between words, the last one for letters not in ``alphabet``.

    Letters count in any script and case is ignored before.
    """
    codes = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.int32, 0x110000)
    codes *= len(alphabet) + 1
    for symbol, letter in enumerate(alphabet, 1):
        codes[ord(letter)] = symbol
    return codes


def symbols(text: str, codes: np.ndarray) -> np.ndarray:
    """The text as symbols, with one gap between words; empty if it has no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    found = codes[points]
    keep = found > 0
    keep[1:] |= found[:-1] > 0
    found = found[keep]
    return found if found.any() else found[:0]


def suffix_automaton(sample: np.ndarray) -> list[dict[int, int]]:
    """Each state's transitions in the automaton of all substrings; state 0 is the start."""
    rows: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sample.tolist():
        new, at = len(rows), last
        rows.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and c not in rows[at]:
            rows[at][c] = new
            at = link[at]
        if at >= 0:
            to = rows[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(rows)
                rows.append(dict(rows[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and rows[at].get(c) == to:
                    rows[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return rows


def laid_out(rows: list[dict[int, int]], width: int, start: int) -> tuple[list[int], np.ndarray]:
    """The place of every state, from ``start`` on, and the table of their steps; see ``Model``.

    States with many transitions choose first. Each draws places until its
    steps fall on free ones, or takes a new stretch at the end.
    """
    size = 4 * sum(map(len, rows)) + 1
    free, drawn, used = bytearray(b"\1") * (size + width), random.Random(0), set()
    places = [0] * len(rows)
    for state in sorted(range(len(rows)), key=lambda i: -len(rows[i])):
        for _ in range(1000):
            at = int(drawn.random() * size)
            if at not in used and all(free[at + c] for c in rows[state]):
                break
        else:
            at = len(free)
            free.extend(b"\1" * width)
        used.add(at)
        places[state] = at
        for c in rows[state]:
            free[at + c] = 0
    places = [at + start for at in places]
    steps = np.full(len(free) + width, -1, np.int64)
    for at, row in zip(places, rows):
        for c, to in row.items():
            steps[at - start + c] = at << 32 | places[to]
    return places, steps


def train(samples: dict[str, list[str]], letters: int) -> Model:
    """Build the automata from ``letters`` symbols of each language's texts at most."""
    alphabet = tuple(sorted({c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha()}))
    codes, width = symbol_codes(alphabet), len(alphabet) + 2
    steps, begun, roots, scale, start, languages = [], [], [], [], 0, []
    for language in sorted(samples):
        found = [symbols(t, codes) for t in samples[language]]
        sample = np.concatenate([np.zeros(0, np.int32), *found])[:letters]
        if not sample.any():
            continue
        rows = [*suffix_automaton(sample), {}]  # the last state ends phrases: a letter not in the sample is one alone
        places, table = laid_out(rows, width, start)
        first = np.full(width, places[-1], np.int64)
        for c, to in rows[0].items():
            first[c] = places[to]
        steps.append(table)
        begun.append(first)
        roots.append(places[0])
        scale.append(math.log2(len(sample) + 1))
        languages.append(language)
        start += table.size
    flat = np.concatenate(steps) if steps else np.zeros(0, np.int64)
    return Model(languages, list(alphabet), flat, np.array(begun), np.array(roots, np.int64), np.array(scale))


def phrases(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Phrases that each language needs for each text, ``[language, text]``."""
    counts = np.zeros((len(model.languages), len(texts)))
    runs = [(i, t[a : a + RUN]) for i, t in enumerate(texts) for a in range(0, len(t), RUN)]
    if not runs or not model.languages:
        return counts
    runs.sort(key=lambda r: -len(r[1]))
    sizes = np.array([len(r) for _, r in runs])
    grid = np.zeros((sizes[0], len(runs)), np.int32)
    for column, (_, run) in enumerate(runs):
        grid[: len(run), column] = run
    state = np.repeat(model.roots[:, None], len(runs), axis=1)
    met = np.ones((len(model.languages), len(runs)), np.int32)
    alive = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    for at, n in enumerate(alive):
        now, old = grid[at, :n], state[:, :n]
        step = model.steps.take(old + now)
        new = step >> 32 != old
        met[:, :n] += new
        state[:, :n] = np.where(new, model.begun.take(now, axis=1), step & 0xFFFFFFFF)
    of = np.array([i for i, _ in runs])
    for language in range(len(counts)):
        counts[language] = np.bincount(of, met[language], len(texts))
    return counts


def labelled_sample(
    docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int, seed: int
) -> dict[str, list[str]]:
    """Texts of ``per_language`` labelled rows of each language, drawn by a hash of the id."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    order = Window.partitionBy(lang_col).orderBy(unit_hash(F.lit(seed), id_col), id_col)
    picked = (
        labelled.select(id_col, lang_col)
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= per_language)
        .collect()
    )
    ids = list({r[0] for r in picked})
    if not ids:
        return {}
    rows = labelled.where(F.col(id_col).isin(ids) & F.col(text_col).isNotNull())
    out: dict[str, list[str]] = {}
    for lang, text in rows.orderBy(unit_hash(F.lit(seed), id_col), id_col, text_col).select(lang_col, text_col).collect():
        out.setdefault(lang, []).append(text)
    return out


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 40,
    letters: int = 40_000,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every row, whatever its label.

    The model learns from ``per_language`` rows of ``labelled`` (``docs``, if
    not given) in each language and ``letters`` letters of them at most; both
    bound the model, not the texts that are scored, which count in full.
    ``lang_pred`` is a label met in training. It is ``und``, with score 0, for
    null texts, texts without a letter, and if nothing was labelled.
    ``score`` is how many phrases the winner saves against the runner-up, as
    a share, from 0 to 1; with a single language, it is 1. Ties go to the
    first label in code-point order. Columns of these names are replaced.
    """
    source = docs if labelled is None else labelled
    model = train(labelled_sample(source, id_col, text_col, lang_col, per_language, seed), letters)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by `letters` per language

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        codes = symbol_codes(tuple(model.alphabet))
        for batch in batches:
            for part in chunks(batch, text_col):
                texts = [symbols(t or "", codes) for t in part[text_col]]
                rates = phrases(model, texts) * model.scale[:, None]
                known = np.array([len(t) > 0 for t in texts]) & bool(model.languages)
                names, scores = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if known.any():
                    names[known] = np.array(model.languages, object)[rates.argmin(axis=0)[known]]
                    ranked = np.sort(rates[:, known], axis=0)
                    scores[known] = 1 - ranked[0] / ranked[1] if len(ranked) > 1 else 1.0
                yield part.assign(lang_pred=names, score=scores)

    kept = docs.drop("lang_pred", "score")
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(run, f"{shape}, lang_pred string, score double")
