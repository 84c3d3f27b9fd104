"""Sources and sinks: delivery files, the landing log, reports."""
