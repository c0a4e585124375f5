"""Sources and sinks: datasets, landed files, stored tables, topics and databases."""
