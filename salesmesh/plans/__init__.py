"""Jobs: bronze loads, the silver build, reports, and incremental refreshes."""
