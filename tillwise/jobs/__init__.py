"""End-to-end jobs that read input tables or files and write the results."""
