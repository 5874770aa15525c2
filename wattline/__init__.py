"""wattline: batch and streaming analytics for an EV charging network on Apache Spark.

Every operator is a plain function over DataFrames. Table snapshots are read with
explicit schemas (:mod:`wattline.sources`), shared column expressions live in
:mod:`wattline.functions`, the business rules in :mod:`wattline.operators`, whole
jobs that read a data folder in :mod:`wattline.plans`, and the request-stream
versions in :mod:`wattline.streaming`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
