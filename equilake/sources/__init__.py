"""Sources and sinks: typed table reads, landed payload parsing, stores."""
