"""starsmith: batch-by-batch star-schema loading for car sales on Apache Spark.

The package turns landed sale records (bronze) into a cleaned, deduplicated
silver layer, keeps four type 1 dimensions with stable consecutive surrogate
keys, upserts a sales fact, and offers reports, audits and ingestion jobs over
the same data.  Every job is a Spark DataFrame plan; nothing passes whole
through the driver.

Layout:

- ``functions``  column expressions (model category, revenue per unit, CSV field
  parsing, name normalisation, the "latest row" ordering)
- ``operators``  generic DataFrame operators (dedupe, consecutive keys, merge,
  dimension upsert, star join, audits, ranking, graph components)
- ``sources``    readers and writers (bronze, CSV lines, API JSON, JDBC, versioned
  Parquet tables)
- ``plans``      the load itself and the report and quality jobs
- ``streaming``  Structured Streaming versions of the loads and reports
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
