"""Sources and sinks: lake layers, landed CSV, message topics and tables."""
