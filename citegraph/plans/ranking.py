"""The ranking job: prepare → rank → attach dates → normalise → write.

:class:`RankingJob` holds one run over a publications table and a
citations table. Stages are computed on first use and kept, so reports
that need several of them (sizes of every stage, say) pay for each once.
The pruned edge list is computed once and kept as soon as it is built:
every later stage — degrees, the DAG check, PageRank — starts from it.
Iterative stages checkpoint their own state.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.config import RankConfig
from citegraph.operators.graph import graph_vertices, topological_levels, vertex_degrees
from citegraph.operators.normalise import Normalised, time_normalise
from citegraph.operators.pagerank import GraphMetrics, graph_metrics
from citegraph.operators.prepare import MIN_DATE, PreparedGraph, date_hint, prepare_graph
from citegraph.operators.quality import require_input_schema
from citegraph.session import cut_lineage, materialize
from citegraph.sources import tables

CLEAN_COLUMNS = ["id", "pagerank", "in_degree", "out_degree", "publication_date", "rescaled_pr", "nn_rescaled_pr"]


@dataclass
class RankingJob:
    """One run of the ranking job over two input tables."""

    publications_raw: DataFrame | None
    citations_raw: DataFrame | None
    config: RankConfig = RankConfig()
    check_schema: bool = True

    @classmethod
    def from_paths(
        cls, spark: SparkSession, publications: str, citations: str, config: RankConfig = RankConfig()
    ) -> "RankingJob":
        return cls(tables.scan(spark, publications), tables.scan(spark, citations), config)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, config: RankConfig = RankConfig()) -> "RankingJob":
        """Inputs ``publications.parquet`` and ``citations.parquet`` of ``data_dir``."""
        return cls(
            tables.read_table(spark, data_dir, "publications"),
            tables.read_table(spark, data_dir, "citations"),
            config,
        )

    @classmethod
    def from_saved(cls, spark: SparkSession, config: RankConfig) -> "RankingJob":
        """A run on the prepared tables at the configured paths, without any raw input."""
        job = cls(None, None, config)
        job.resume(*tables.resume_prepared(spark, config.edges_path, config.publications_path))
        return job

    def __enter__(self) -> "RankingJob":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Release the tables this run keeps in memory; its results must be written by then."""
        for held in self.__dict__.pop("_held", []):
            held.unpersist()
        for name in ("edges", "publications", "degrees", "hint", "levels", "metrics", "ranked", "normalised"):
            self.__dict__.pop(name, None)

    def _hold(self, df: DataFrame) -> DataFrame:
        held = materialize(df)
        self.__dict__.setdefault("_held", []).append(held)
        return held

    @cached_property
    def prepared(self) -> PreparedGraph:
        """The prepared tables as plans; nothing is computed yet."""
        if self.check_schema:
            require_input_schema(self.publications_raw, self.citations_raw, self.config.columns)
        return prepare_graph(self.publications_raw, self.citations_raw, self.config)

    def save(self) -> None:
        """Save the prepared tables at the configured paths."""
        tables.save_prepared(self.edges, self.publications, self.config.edges_path, self.config.publications_path)

    def resume(self, edges: DataFrame, publications: DataFrame) -> None:
        """Use prepared tables saved by an earlier run instead of preparing again."""
        dated = publications.select(F.col("id").cast("string").alias(self.config.columns.pub_id), MIN_DATE)
        self.__dict__["prepared"] = PreparedGraph(edges=edges, publications=publications, dated_articles=dated)

    @cached_property
    def edges(self) -> DataFrame:
        return self._hold(self.prepared.edges)

    @cached_property
    def publications(self) -> DataFrame:
        return self._hold(self.prepared.publications)

    @cached_property
    def degrees(self) -> DataFrame:
        return self._hold(vertex_degrees(self.edges))

    @property
    def vertices(self) -> DataFrame:
        return graph_vertices(self.edges)

    @cached_property
    def hint(self) -> DataFrame:
        return self._hold(date_hint(self.prepared.dated_articles, self.config.columns.pub_id))

    @cached_property
    def levels(self) -> DataFrame | None:
        """Levels that fall along every edge, if dates lead to some; see :func:`topological_levels`."""
        return topological_levels(self.edges, self.hint)

    @cached_property
    def metrics(self) -> GraphMetrics:
        c = self.config
        return graph_metrics(
            self.edges,
            damping=c.damping,
            epsilon=c.epsilon,
            iterations=c.iterations,
            method=c.method,
            hint=self.hint,
        )

    @cached_property
    def ranked(self) -> DataFrame:
        """Graph metrics joined to the prepared publications (repeated rows repeat)."""
        return self._hold(self.metrics.table.join(self.publications, "id"))

    @cached_property
    def normalised(self) -> Normalised:
        c = self.config
        return time_normalise(
            self.ranked,
            field=c.field,
            date_col="publication_date",
            aggregation=c.aggregation,
            out_degree=c.out_degree,
            filter_out_degree=c.filter_out_degree,
        )

    @property
    def full_result(self) -> DataFrame:
        return self.normalised.table

    @property
    def clean_result(self) -> DataFrame:
        return clean_result(self.full_result)

    def write(self, output_base: str, test: bool = False) -> dict[str, str]:
        """Write the results under ``<output_base>/<UTC timestamp>[/test]``.

        With normalisation on: ``pr_norm_full`` and ``pr_norm_clean``;
        otherwise ``pr_non_norm``.
        """
        folder = tables.run_folder(output_base, test)
        if self.config.time_normalise:
            full = cut_lineage(self.full_result)
            return tables.write_results(folder, {"pr_norm_full": full, "pr_norm_clean": clean_result(full)})
        return tables.write_results(folder, {"pr_non_norm": self.ranked})


def clean_result(full: DataFrame) -> DataFrame:
    """The seven published columns, rows with a score only."""
    return full.select(*CLEAN_COLUMNS).where(F.col("rescaled_pr").isNotNull())
