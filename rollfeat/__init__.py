"""Spark-native feature engineering and scoring for entity-keyed history tables.

The package turns a set of related tables (one base table keyed by an entity, plus child
history tables) into one wide, model-ready row per entity, and scores it with gradient-boosted
trees. Credit-default prediction is the worked example.

Layout:

- ``sources``   reading and writing tables (Parquet, CSV), declared schemas, ingestion.
- ``functions`` column-expression builders: missing-value predicates, roles, safe ratios.
- ``operators`` schema-agnostic ``DataFrame -> DataFrame`` building blocks.
- ``plans``     the credit-risk jobs composed from the operators, each ``(spark, data_dir)``.
- ``streaming`` incremental and Structured Streaming versions of the rollups and scoring.
"""

__version__ = "0.1.0"
