"""Sources and sinks: declared schemas, stored tables, API payloads and CSV reports."""
