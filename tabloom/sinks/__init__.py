"""Writers for CSV outputs, day-partitioned tables and database tables."""
