"""flowdeck: declarative batch data pipelines on PySpark.

A pipeline reads CSV, delimited text, JSON, Parquet and JDBC sources into
named tables, transforms them with Spark SQL, and writes the results to
files or database tables.  Steps compose into lazy DataFrame plans, so
Catalyst optimises across step boundaries and Spark runs the work on the
cluster.  The caller always supplies the ``SparkSession``; importing the
package has no side effects.
"""

from flowdeck.plans.dataflow import Dataflow, SinkStep, SourceStep, SqlStep

__all__ = [
    "Dataflow",
    "SinkStep",
    "SourceStep",
    "SqlStep",
]
