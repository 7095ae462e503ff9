"""DataFrame-to-DataFrame operators over parsed event-log lines."""
