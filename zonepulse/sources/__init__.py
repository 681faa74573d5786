"""Sources and sinks: landed tables, the event stream and the update log."""
