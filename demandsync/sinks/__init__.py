"""Writers for plain and date-partitioned tables, batch logs, keyed tables and the request outbox."""
