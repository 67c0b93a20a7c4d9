"""Table schemas, typed readers, sinks and the bills store."""
