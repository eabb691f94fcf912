"""Sources and sinks: broker records, stored tables, archives and exports."""
