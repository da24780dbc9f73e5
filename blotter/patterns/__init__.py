"""Incident pattern detection: spatiotemporal repeats, hot spots and linked cases."""
