"""The mart's jobs: staging, dimensions, the fact, validation, reports and the anomaly study."""
