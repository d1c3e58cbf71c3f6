"""Spark-native analytics for online-marketplace listings.

The package loads search results, keeps an append-only raw table, models it as a
star schema (one listing fact, seven dimensions, three bridges), keeps a type-2
history of seller feedback, and computes pricing and quality marts plus data-quality
checks. Every transform is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL primitives, so Catalyst plans and Spark executes all the work.

Layout:

* ``marketlens.schemas``     declared schemas of pages, raw rows and staged arrays
* ``marketlens.functions``   column expressions (keys, scores, parsing, statistics)
* ``marketlens.sources``     readers and writers for tables and landed pages
* ``marketlens.operators``   the transforms: ingest, staging, star, history, marts, checks
* ``marketlens.plans``       jobs and named queries that read tables from a folder
* ``marketlens.streaming``   restartable ingest of landed pages with running aggregates
"""

__version__ = "0.1.0"
