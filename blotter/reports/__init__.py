"""Dashboard queries. Those that take a `StarSchema` accept a published or a derived one."""
