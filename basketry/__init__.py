"""basketry: retail sales ingestion, product-name enrichment and market-basket mining on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``basketry.operators``), column
expressions (``basketry.functions``), readers and writers (``basketry.sources``), streaming jobs
(``basketry.streaming``) and the Bronze / Silver / Gold stage plans that chain them
(``basketry.plans``). Everything runs as Spark SQL plans on the cluster; nothing is collected to
the driver except small scalars such as a basket count.
"""

__version__ = "0.1.0"
