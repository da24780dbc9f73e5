"""Update tables incrementally from deliveries and newer extracts, and report what changed."""
