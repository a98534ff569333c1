"""Sources and sinks: landed feeds, CSV and JSON text, stored tables."""
