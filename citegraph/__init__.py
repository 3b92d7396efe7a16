"""citegraph: citation-graph ranking on Spark.

Prepares publication and citation extracts into a citation graph, checks
it for cycles, scores publications with PageRank and removes the age bias
of the score with a rolling z-score over the date order. Every step is a
DataFrame operation, so the graph never has to fit on one machine.
"""

__version__ = "0.1.0"
