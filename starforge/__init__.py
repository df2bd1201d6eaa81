"""starforge: build and check a dimensional warehouse with PySpark.

The package turns the raw tables of an order-management database into a star
schema (calendar, office, product, employee and customer dimensions, sales and
payment facts), offers reusable table transforms and data-quality checks, and
runs the nightly jobs that land, build, refresh and verify the warehouse.
Everything is a DataFrame-in, DataFrame-out function planned by Catalyst.

Layout:
    sources/    raw schemas, readers, loaders and table sinks
    functions/  column derivations (dates, keys, numbers, URLs, cleaning)
    operators/  table operators (joins, reshaping, sequence keys, checks, sketches)
    plans/      star builders, warehouse jobs, reports and models
    streaming/  Structured Streaming ingest, aggregation and upsert jobs
    jobs/       one callable per named job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
