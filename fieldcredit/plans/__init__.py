"""End-to-end jobs: lake layers, analysis tables, training recipes and monitoring."""
