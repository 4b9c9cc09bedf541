"""Sources and sinks: the given tables, landed documents, CSV, warehouse, JDBC, HTTP."""
