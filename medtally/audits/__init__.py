"""Data-quality reports on data that loads silently skip and on integrity issues in stored tables."""
