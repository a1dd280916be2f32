"""Column expressions for IP addresses, timestamps, strings, JSON and flow record wire formats."""
