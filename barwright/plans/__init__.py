"""End-to-end jobs that chain operators, write tables and can be rerun after an interruption."""
