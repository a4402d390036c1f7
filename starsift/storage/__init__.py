"""Table storage: scratch space for intermediate data and versioned directories for results."""
