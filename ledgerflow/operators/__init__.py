"""DataFrame-in, DataFrame-out operators. None opens a session or collects rows."""
