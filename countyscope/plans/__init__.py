"""Domain jobs: staging, warehouse, reports, audits and the refresh."""
