"""Data tests, audits and monitoring that detect and quantify data quality issues."""
