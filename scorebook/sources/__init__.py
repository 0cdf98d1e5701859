"""Reading the stored tables and pages, and writing results."""
