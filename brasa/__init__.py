"""brasa: a PySpark library for layered (bronze, silver, gold) wildfire detection pipelines.

The library turns raw CSV extracts of satellite fire detections into typed tables, cleans
coded missing values, assigns keys, builds grouped summaries, keeps earlier loads readable
as snapshots and answers top-k serving queries. Every job is a plain DataFrame plan that
Catalyst optimises; nothing is collected to the driver.

Layout:
    brasa.functions   column expressions (CSV fields, strict parsing, codes, grid cells)
    brasa.operators   DataFrame -> DataFrame building blocks
    brasa.sources     landed CSV lines, CSV/JSON files, tables and snapshots
    brasa.plans       the named jobs and reports, each a function of (spark, data_dir)
    brasa.streaming   Structured Streaming versions of ingest and gold
"""

__version__ = "0.1.0"
