"""Payment-transaction analytics on Spark."""
