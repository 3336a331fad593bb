"""claimslake: health-insurance claims data quality and analytics on Apache Spark.

Raw feeds (batch claim CSV files, claim event JSON lines, the member master,
provider JSON documents and the ICD-10 code list) are landed in *bronze*,
typed, validated and de-duplicated into *silver*, and served as *gold*
views and reports.  Everything is expressed with DataFrames and Spark SQL so
that Catalyst and adaptive query execution plan the work.

Package layout:

* ``functions``  column expressions: parsing, masks, fraud scoring
* ``operators``  reusable DataFrame operators: rules, versioning, checks
* ``plans``      per-feed typing and validation, gold views and reports
* ``sources``    landing-zone readers, JDBC, table layout and writers
* ``streaming``  draining landed files into bronze, incremental upserts
* ``jobs``       the refresh jobs that tie these together
* ``views``      every named query as ``f(spark, tables_dir) -> DataFrame``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
