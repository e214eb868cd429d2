"""Sources and sinks: input tables, topics, date-partitioned tables and keyed tables."""
