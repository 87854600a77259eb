"""orderstar: a Spark-native order-line warehouse.

Loads wide order-line extracts, builds a star schema (six dimensions and
one fact table), computes sales, customer, regional and shipping analytics,
audits data quality, merges daily delta files and maintains streaming
rollups. Every job is a plan of DataFrame operations that Spark optimises
and runs in parallel; the package holds no single-machine engine.
"""

__version__ = "0.1.0"
