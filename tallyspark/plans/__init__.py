"""End-to-end loads composed from the operators and the sources."""
