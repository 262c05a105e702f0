"""faultline: asset reliability and risk analytics on Apache Spark.

From an outage (fault) log and a register of never-failed assets, the library
cleans and validates the data, builds per-asset reliability features, flags
chronically failing equipment, fits survival models and classifiers for the
probability of failure (PoF), scores the consequence of failure (CoF), and
produces ranked maintenance lists and report tables.

Every operator is a function from DataFrames to a DataFrame, so the work runs
as Spark jobs that partition and shuffle on the asset id.
"""

__version__ = "0.3.0"
