"""End-to-end jobs, and every report as a function of a folder of tables."""
