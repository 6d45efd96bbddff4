"""adresnik: monthly address-register deliveries turned into versioned, queryable Spark tables.

The package reads the publisher's raw address lines and XML records, normalises them into an
address table with municipality, neighbourhood and street dimensions, gates each delivery on
row-count drift, publishes accepted snapshots while keeping the previous one, maintains the
per-address flat counts and answers address lookups.

Layout:

- ``functions``: column expressions (lenient parsing, codes, versions, street names).
- ``sources``: scans of CSV files, XML records, the landing folder and pair extracts.
- ``operators``: DataFrame transformations (normalisation, quality, flats, lookups, changes).
- ``plans``: the jobs that write: snapshot store, address sync, flat-count sync, export.
- ``streaming``: Structured Streaming versions of the arrival-driven jobs.
- ``jobs``: one function per named query, taking ``(spark, tables_dir)``.
"""

__all__ = ["jobs"]
