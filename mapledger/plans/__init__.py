"""Multi-step jobs that write tables: loads, refreshes, merges and exports."""
