"""Sources and sinks: registry tables, the export CSV dialect, file layouts."""
