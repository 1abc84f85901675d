"""End-to-end jobs over the graphs the tables describe."""
