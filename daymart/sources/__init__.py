"""Table schemas, readers, loads, sinks, catalog tables and file compaction."""
