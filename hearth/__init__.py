"""hearth: property-listing analytics on Spark.

Extracts listing cards from stored search pages, parses and deduplicates
their free-text fields, loads them incrementally into a dimensional model,
and answers market reports, geocoding joins, table snapshots and operations
log reports, all as DataFrame and Spark SQL plans.
"""

__version__ = "0.1.0"
