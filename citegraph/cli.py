"""Command-line front end of the ranking job.

    python -m citegraph.cli --publications PATH --citations PATH --output-base PATH

Reads the two inputs, prepares the citation graph, ranks it and (unless
``--no-time-normalise``) writes the age-normalised full and clean results
under ``<output-base>/<UTC timestamp>/``. ``--test`` runs on the first file
of each input only and writes under ``.../test``. Prepared tables can be
saved with ``--save-edges``/``--save-publications`` and reused with
``--resume-edges``/``--resume-publications``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from citegraph.config import Columns, RankConfig
from citegraph.plans.ranking import RankingJob
from citegraph.session import RECOMMENDED_CONF
from citegraph.sources import tables


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="citegraph", description=__doc__.splitlines()[0])
    p.add_argument("--publications", required=True, help="publication records: file, folder or glob")
    p.add_argument("--citations", required=True, help="citation rows: file, folder or glob")
    p.add_argument("--output-base", required=True, help="folder that receives one timestamped run folder")
    p.add_argument("--test", action="store_true", help="first file of each input only; write under test/")
    p.add_argument("--date-cutoff", default=None, help="keep publications dated before YYYY-MM-DD")
    p.add_argument("--iterations", type=int, default=1000)
    p.add_argument("--damping", type=float, default=0.5)
    p.add_argument("--epsilon", type=float, default=1e-13)
    p.add_argument("--method", choices=["power", "series"], default="series")
    p.add_argument("--aggregation", choices=["year", "quarter", "month"], default="quarter")
    p.add_argument("--field", default="pagerank", help="metric to normalise")
    p.add_argument("--out-degree", default="out_degree")
    p.add_argument("--filter-out-degree", action="store_true", help="drop uncited-citing rows before normalising")
    p.add_argument("--no-time-normalise", action="store_true")
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--publication-type", default="article")
    p.add_argument("--id-column", default="id")
    p.add_argument("--date-column", default="publication_date")
    p.add_argument("--type-column", default="publication_type")
    p.add_argument("--citing-column", default="pub_id")
    p.add_argument("--cited-column", default="cited_id")
    p.add_argument("--save-edges", default=None)
    p.add_argument("--save-publications", default=None)
    p.add_argument("--resume-edges", default=None)
    p.add_argument("--resume-publications", default=None)
    return p


def config_from(args: argparse.Namespace) -> RankConfig:
    return RankConfig(
        columns=Columns(
            pub_id=args.id_column,
            pub_date=args.date_column,
            pub_type=args.type_column,
            citing=args.citing_column,
            cited=args.cited_column,
        ),
        type_value=args.publication_type,
        date_cutoff=args.date_cutoff,
        seed=args.seed,
        iterations=args.iterations,
        damping=args.damping,
        epsilon=args.epsilon,
        method=args.method,
        out_degree=args.out_degree,
        aggregation=args.aggregation,
        field=args.field,
        filter_out_degree=args.filter_out_degree,
        time_normalise=not args.no_time_normalise,
    )


def run(spark: SparkSession, args: argparse.Namespace) -> dict[str, str]:
    if bool(args.resume_edges) != bool(args.resume_publications):
        raise ValueError("--resume-edges and --resume-publications go together")
    config = config_from(args)
    pubs, cits = args.publications, args.citations
    if args.test:
        pubs, cits = tables.first_shard(spark, pubs), tables.first_shard(spark, cits)
    job = RankingJob.from_paths(spark, pubs, cits, config)
    if args.resume_edges and args.resume_publications:
        job.resume(*tables.resume_prepared(spark, args.resume_edges, args.resume_publications))
    elif args.save_edges or args.save_publications:
        tables.save_prepared(job.edges, job.publications, args.save_edges, args.save_publications)
    return job.write(args.output_base, test=args.test)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    builder = SparkSession.builder.appName("citegraph")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    print(json.dumps(run(spark, args)))


if __name__ == "__main__":
    main()
