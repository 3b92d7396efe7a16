"""Document quality by co-training two classifiers that see different things.

One classifier sees the text alone, the other the record's metadata. Each
starts from labelled documents. In every round both score all documents,
and each hands those without a label that it is surest of, with its own
verdict, to the other as further training rows. No row is handed over in two rounds. Scores of both are calibrated on labelled
documents kept aside and combined as independent evidence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.llm.running_totals import unit_hash
from citegraph.llm.storage import stored
from citegraph.llm.texts import chunks

#: Categories of a metadata column are hashed into so many features.
CATEGORIES = 32


def text_features(data: bytes | None) -> np.ndarray:
    """How a text is written: shares of ASCII characters (square roots), capitals, repetition and length."""
    data = data or b""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words, lines = data.split(), data.split(b"\n")
    more = [
        counts[65:91].sum() / size,
        counts[128:].sum() / size,
        len(set(words)) / max(1, len(words)) ** 0.9,
        len(set(lines)) / len(lines),
        np.log1p(len(data)) / 10,
        len(words) * 5 / size,
    ]
    return np.concatenate([np.sqrt(counts[10:127] / size), more]).astype(np.float32)


def _metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Numbers as logarithms, anything else as one of ``CATEGORIES`` hashed categories."""
    parts = []
    for name in columns:
        if docs.schema[name].dataType.typeName() in ("long", "integer", "double", "float", "short"):
            known = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
            parts.append(F.array(F.log1p(F.greatest(F.when(F.isnan(known), 0.0).otherwise(known), F.lit(0.0))) / 10))
        else:
            own = F.pmod(F.xxhash64(F.lit(name), F.col(name).cast("string")), F.lit(CATEGORIES))
            parts.append(F.transform(F.sequence(F.lit(0), F.lit(CATEGORIES - 1)), lambda i, own=own: (own == i).cast("double")))
    return F.concat(*parts).cast("array<float>")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 15) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _margin(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def _surest(views: DataFrame, models: list[np.ndarray], count: int, used: np.ndarray) -> list[pd.DataFrame]:
    """For each view, the ``count`` rows it is surest are good, and as many it is surest are bad.

    Rows whose ``place`` is among ``used`` are passed over, and rows that share one count once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[~batch["place"].isin(used)]
            if batch.empty:
                continue
            margins = [_margin(np.stack(batch[v].to_numpy()), m) for v, m in zip(("content", "metadata"), models)]
            yield pd.DataFrame({"place": batch["place"], "content": margins[0], "metadata": margins[1]})

    scored = stored(views.select("place", "content", "metadata").mapInPandas(run, "place double, content double, metadata double"), "margins")
    found = []
    for view in ("content", "metadata"):
        for good, order in ((1, F.desc(view)), (0, F.asc(view))):
            side = scored.where(F.col(view) > 0 if good else F.col(view) < 0)
            found.append(side.orderBy(order, "place").limit(count).select("place", F.lit(view).alias("view"), F.lit(good).alias("good")))
    picked = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3]).distinct()
    rows = views.join(F.broadcast(picked), "place").select("view", "good", "place", "content", "metadata")
    rows = rows.dropDuplicates(["view", "good", "place"]).toPandas()
    return [rows[rows["view"] == view] for view in ("content", "metadata")]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata_cols: Sequence[str] = ("source", "lang", "n_chars"),
    rounds: int = 3,
    exchanged: int = 500,
    max_labelled: int = 20_000,
) -> DataFrame:
    """``doc_id, content_score, metadata_score, score, good``, one row per input row.

    ``labels`` holds ``id_col`` and ``label_col``, 1 for good and 0 for bad;
    null labels and ids are passed over. Training uses ``max_labelled`` of them
    at most, drawn by a hash of the id, a quarter for calibration. In each of
    ``rounds`` both classifiers score all documents without one of these labels
    and hand over ``exchanged`` of each kind. Scores are probabilities; ``good`` means a ``score`` of at
    least one half. Null texts count as empty. If labels do not show both
    kinds, all scores are one half. An empty table gives an empty result.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "data"):
                yield part.drop(columns="data").assign(content=[text_features(t) for t in part["data"]])

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(
        F.col(id_col).alias("doc_id"), unit_hash(id_col, text_col).alias("place"),
        _metadata(docs, metadata_cols).alias("metadata"), F.col(text_col).cast("binary").alias("data"),
    )
    views = stored(picked.mapInPandas(describe, f"doc_id {kind}, place double, metadata array<float>, content array<float>"), "views")

    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("y")).where("doc_id IS NOT NULL AND y IN (0, 1)")
    known = known.orderBy(unit_hash("doc_id"), "doc_id").limit(max_labelled)
    sample = views.join(F.broadcast(known), "doc_id").orderBy("place").toPandas()
    aside = np.arange(len(sample)) % 4 == 3
    calibrated = None
    if min((sample["y"][~aside] == k).sum() for k in (0, 1)) and min((sample["y"][aside] == k).sum() for k in (0, 1)):
        names = ("content", "metadata")
        own = [[(np.stack(sample[v][~aside].to_numpy()), sample["y"][~aside].to_numpy())] for v in names]
        models = [fit_logistic(*rows[0]) for rows in own]
        unlabelled = views.join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti")
        used = np.zeros(0)
        for _ in range(rounds):
            handed = _surest(unlabelled, models, exchanged, used)
            used = np.concatenate([used, *(rows["place"] for rows in handed)])
            for view, (name, given) in enumerate(zip(names, reversed(handed))):
                if len(given):
                    own[view].append((np.stack(given[name].to_numpy()), given["good"].to_numpy()))
            models = [fit_logistic(*(np.concatenate(x) for x in zip(*rows))) for rows in own]
        y = sample["y"][aside].to_numpy()
        scales = [fit_logistic(_margin(np.stack(sample[v][aside].to_numpy()), m)[:, None], y) for v, m in zip(names, models)]
        calibrated = (models, scales, np.log(y.mean() / (1 - y.mean())))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            odds = np.zeros((3, len(batch)))
            if calibrated and len(batch):
                models, scales, prior = calibrated
                for at, name in enumerate(("content", "metadata")):
                    odds[at] = _margin(_margin(np.stack(batch[name].to_numpy()), models[at])[:, None], scales[at])
                odds[2] = odds[0] + odds[1] - prior
            chance = 1 / (1 + np.exp(-odds))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "content_score": chance[0], "metadata_score": chance[1], "score": chance[2], "good": chance[2] >= 0.5}
            )

    return views.mapInPandas(score, f"doc_id {kind}, content_score double, metadata_score double, score double, good boolean")
