"""Table reads, report pages, keyed writes and run settings."""
