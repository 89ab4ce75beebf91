"""DataFrame-to-DataFrame jobs: staging, marts, quality checks, analytics, audits, mining."""
