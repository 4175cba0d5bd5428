"""Jobs that read the stored tables and return or publish results."""
