"""Sources and sinks: the flight-record store, catalog tables, CSV files and export lines."""
