"""pricetide: retail price and cost-of-living analytics on Spark DataFrames.

The package turns versioned product listings into daily price and availability
metrics by census division, province and country, places stores in their
divisions with a distributed spatial join, cleans official monthly price-index
and food-price series and computes their changes, and audits the results.

Layout:

* ``functions``  column expressions (region codes, label parsing, JSON fields,
  map projection, surrogate keys, exact decimal rounding)
* ``operators``  table-level building blocks (interval expansion, spatial
  covers join, series windows, grouping sets, graph components)
* ``sources``    reading declared sources, JDBC import, shapefile ingest,
  writing tables and publishing views
* ``plans``      the datasets and reports, each a function of DataFrames, plus
  jobs that read source folders and publish results
* ``streaming``  Structured Streaming jobs that keep stored results current
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
