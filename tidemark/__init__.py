"""tidemark: layered, continuously updated warehouses on keyed tables, built on Spark.

Every stored table has a primary key and every write is an upsert.  The library
expresses that model with plain DataFrame operations:

* ``tidemark.sources``   typed readers for the landed feeds and a keyed, bucketed
                          table store that lives under the session's checkpoint folder;
* ``tidemark.operators`` change folds, partial updates, joins, window statistics,
                          rankings, metrics and data-quality checks;
* ``tidemark.functions`` Column helpers shared by the operators;
* ``tidemark.plans``     the batch jobs of the three workloads (auction join, wide
                          table, power warehouse), each a function of ``(spark, data_dir)``;
* ``tidemark.streaming`` the same jobs kept current by Structured Streaming.
"""

__version__ = "0.1.0"
