"""DataFrame -> DataFrame jobs. None of them creates a session or collects rows."""
