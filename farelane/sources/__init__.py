"""Sources and sinks: text files, topics, catalog tables and month-partitioned datasets."""
