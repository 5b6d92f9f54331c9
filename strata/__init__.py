"""strata: a Spark-native bronze/silver/gold sales warehouse.

Raw CRM and ERP extracts are typed into a bronze layer, cleaned into a
silver layer and published as a gold star schema (customer and product
dimensions around a sales fact), with reusable data-quality checks and
load reports.  Everything is expressed with the DataFrame and Spark SQL
APIs so that Catalyst plans the work and it scales out with the cluster.

Subpackages:

* ``functions``  -- column expressions (cleansing rules, date conversion).
* ``operators``  -- DataFrame operators (deduplication, interval rebuild,
  null-aware anti joins, skew-safe lookups, dense surrogate keys).
* ``sources``    -- table schemas, reading given tables, parsing CSV
  extracts, catalog tables with safe full refresh.
* ``plans``      -- the silver and gold table builds, the quality checks
  and the layer loads, each also runnable as a job over a folder of
  Parquet tables.
* ``streaming``  -- Structured Streaming variants of the loads.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
