"""Source table profiling and checks for data quality issues that affect the silver and gold layers."""
