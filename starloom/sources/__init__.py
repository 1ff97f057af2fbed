"""Sources, sinks and table storage."""
