"""Sources and sinks: feed files, folders of tables, CSV exports, stored reports and the published tables."""
