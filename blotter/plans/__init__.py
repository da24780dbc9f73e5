"""Multi-step pipelines: loads, builds, restarts and exports."""
