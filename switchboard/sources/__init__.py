"""Reading and writing tables: leg extracts, the month-partitioned leg table, lookups."""
