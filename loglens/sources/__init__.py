"""Sources and sinks: stored tables, log directories and rendered log lines."""
