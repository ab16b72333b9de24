"""innsure: replication, conformance, upserts and reporting marts for an
accommodation-insurance business, written as Spark DataFrame jobs.

Layout
------
- ``innsure.sources``    declared source schemas, scans, JSON-lines staging,
                         chunked files, JDBC reads and the warehouse table writer.
- ``innsure.functions``  column expressions (test-traffic markers, claim stages,
                         premium and currency rules, JSON fields, time parsing).
- ``innsure.operators``  DataFrame transformations: conformance, joins, latest
                         row per key, aggregates and table maintenance.
- ``innsure.plans``      the business jobs: views, the three marts, replication,
                         mart refresh and reconciliation.
- ``innsure.streaming``  Structured Streaming versions of the replicas.
"""

__version__ = "0.1.0"
