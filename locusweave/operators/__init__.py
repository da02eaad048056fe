"""DataFrame to DataFrame steps used by the loads and the analytical queries."""
