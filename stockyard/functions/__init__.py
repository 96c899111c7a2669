"""Column expressions applied to whole tables (keys, arithmetic, buckets,
distances, URL parts, JSON fields), all native Spark expressions."""
