"""Sources and sinks: files, catalog tables, JDBC databases and the archive step."""
