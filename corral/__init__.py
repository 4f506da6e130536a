"""corral: batch preparation and dimensional analytics for shelter outcome feeds on Spark.

The package cleans a raw outcome feed, builds a star-schema warehouse with
repeatable surrogate keys, audits it, answers reports over it, standardizes
numeric measurement tables, and keeps some of those results current from a
stream of arriving feed files. Every job is a Spark DataFrame plan; nothing is
pulled through the driver.

Layout:
    functions/  Column -> Column helpers (tokens, mixed-format dates, names)
    operators/  generic DataFrame -> DataFrame building blocks
    sources/    readers and writers (feed, delimited text, tables, JDBC)
    plans/      the shelter jobs: cleaning, warehouse, reports, audits, ...
    streaming/  Structured Streaming versions of the incremental jobs
    jobs        one (spark, data_dir) entry point per named job
"""

__version__ = "0.1.0"
