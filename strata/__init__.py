"""strata: a Spark-native bronze/silver/gold warehouse for CRM and ERP sales extracts.

The library is a set of DataFrame-to-DataFrame operators (``strata.operators``), column
expressions (``strata.functions``), table specs and storage (``strata.sources``), the
warehouse builds composed from them (``strata.plans``) and streaming variants of the sales
cleansing (``strata.streaming``).  ``strata.jobs`` exposes every query as a function of
``(spark, source_dir)``.
"""

__version__ = "0.1.0"
