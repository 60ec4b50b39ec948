"""Sources and sinks: capture tables, pages, messages, JSON archives and API responses."""
