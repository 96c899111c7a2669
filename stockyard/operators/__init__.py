"""General table operators: reshaping (pivot, unpivot, column selection,
blanks, value counts, series and date spines), first row per key, unions
across differing schemas and sharded tables, and neighbour rows in a sorted
order computed in range buckets."""
