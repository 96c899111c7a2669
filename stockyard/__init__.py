"""stockyard: a Spark-native market-data warehouse.

Quotes, daily bars, company profiles and head-office locations are turned into
a star schema (three dimensions and one fact) and three reports, with
data-quality suites that stop a run when a layer is wrong. Around that core the
package offers the general table operators such work needs: pivot and unpivot,
deduplication, unions across differing schemas, date spines, surrogate keys,
histogram buckets, URL and distance columns, and table-to-table comparisons.

Every operator is a function from DataFrames to a DataFrame, planned by
Catalyst and run by Spark; Python only runs inside tasks where a caller
supplies a per-symbol function.
"""

__version__ = "0.1.0"
