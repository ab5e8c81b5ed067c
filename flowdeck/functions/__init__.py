"""Column functions: expressions over text, dates and log lines."""
