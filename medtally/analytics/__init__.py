"""Supply analytics over the fact tables."""
