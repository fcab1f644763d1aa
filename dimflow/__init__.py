"""dimflow: refresh a dimensional warehouse in batch and in streams with Spark.

The library discovers source tables, lands them unchanged in a raw layer,
cleans the product dimensions with declarative select, fill and rename rules,
flattens the product hierarchy into a published table, and keeps sales facts
current with deduplication, upserts and incremental extracts.  Every step is
an ordinary DataFrame transformation, so Catalyst plans it and the cluster
runs it in parallel.

Sub-packages:

* ``functions`` - column rules: project, rename, fill, filter, cast, preview.
* ``operators`` - table operators: joins with suffixes, revision handling,
  upsert merge, gap-free row index, data checks.
* ``sources`` - the source catalog, the layered warehouse store, CSV export
  and incremental extraction.
* ``plans`` - the refresh jobs and the reports built on them.
* ``streaming`` - Structured Streaming versions of landing, dedupe, upsert,
  aggregation and quarantine.
"""

__version__ = "0.1.0"
