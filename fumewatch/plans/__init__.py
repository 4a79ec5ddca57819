"""End-to-end sensor jobs, reports and runnable queries."""
