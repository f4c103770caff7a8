"""Sources: history tables, landed API responses, transports and JDBC."""
