"""Sources and sinks: stored tables, text log folders, report files, catalog tables."""
