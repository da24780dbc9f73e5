"""Star schema models: staging, the four dimensions and the incident fact table."""
