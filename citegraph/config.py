"""Typed, validated options of the ranking job."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from citegraph.functions.dates import PERIODS, parse_cutoff


@dataclass(frozen=True)
class Columns:
    """Input column names (all configurable)."""

    pub_id: str = "id"
    pub_date: str = "publication_date"
    pub_type: str = "publication_type"
    citing: str = "pub_id"
    cited: str = "cited_id"


@dataclass(frozen=True)
class RankConfig:
    """Options of the prepare → rank → normalise job.

    ``type_value`` selects the publication type that becomes graph vertices;
    ``date_cutoff`` (``YYYY-MM-DD``) keeps only publications whose earliest
    possible date lies strictly before it; ``seed`` drives the reproducible
    date fill. PageRank runs with ``damping`` until the L1 change of a round
    is below ``epsilon`` or ``iterations`` rounds have run. ``aggregation``
    is the period whose busiest member sets the normalisation window, and
    ``field`` the metric that is normalised. ``edges_path`` and
    ``publications_path`` name where the prepared tables are saved and read
    again.
    """

    columns: Columns = field(default_factory=Columns)
    type_value: str = "article"
    date_cutoff: str | None = None
    seed: int = 42
    iterations: int = 1000
    damping: float = 0.5
    epsilon: float = 1e-13
    method: str = "series"
    out_degree: str = "out_degree"
    aggregation: str = "quarter"
    field: str = "pagerank"
    filter_out_degree: bool = False
    time_normalise: bool = True
    edges_path: str | None = None
    publications_path: str | None = None

    def __post_init__(self) -> None:
        if self.date_cutoff is not None:
            parse_cutoff(self.date_cutoff)
        if not isinstance(self.iterations, int) or self.iterations < 1:
            raise ValueError(f"iterations must be a positive integer, got {self.iterations!r}")
        if not 0.0 < float(self.damping) < 1.0:
            raise ValueError(f"damping must lie strictly between 0 and 1, got {self.damping!r}")
        if not float(self.epsilon) > 0.0:
            raise ValueError(f"epsilon must be positive, got {self.epsilon!r}")
        if self.method not in ("power", "series"):
            raise ValueError(f"method must be 'power' or 'series', got {self.method!r}")
        if (self.edges_path is None) != (self.publications_path is None):
            raise ValueError("edges_path and publications_path go together")
        check_period(self.aggregation)

    def with_(self, **changes) -> "RankConfig":
        return replace(self, **changes)


def check_period(period: str) -> str:
    """Return ``period`` if it is supported, else raise ``ValueError``.

    ``minimum_valid`` is refused: no such period is ever defined.
    """
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose one of {list(PERIODS)}")
    return period
