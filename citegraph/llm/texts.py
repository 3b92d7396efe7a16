"""Small helpers for work on whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: A word is a run of bytes other than ASCII white space; ``bytes.split()`` cuts exactly there.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes of text handled at a time, so that a task's arrays stay small. A longer text is handled alone.
CHUNK_BYTES = 4_000_000


def chunks(pdf: pd.DataFrame, column: str, limit: int = CHUNK_BYTES) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes together."""
    if not len(pdf):
        return
    sizes = np.fromiter((len(x) if x is not None else 0 for x in pdf[column]), np.int64, len(pdf))
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(pdf)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield pdf.iloc[a:b]
