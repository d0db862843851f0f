"""reportlens: profiling, cleaning and exploratory analysis of sighting-report tables on Spark.

The library is a set of lazy DataFrame -> DataFrame operators (``operators``),
column expressions (``functions``), readers (``sources``), named batch jobs
(``plans``) and Structured Streaming jobs (``streaming``).  Every job is built
from native Spark expressions so that Catalyst can prune columns, push filters
into the scan and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
