"""Jobs that modify a store: loads, corrections, repairs, summaries and exports."""
