"""Sources and sinks: decoded tables, delivered JSON and CSV files, report files."""
