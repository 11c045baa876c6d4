"""End-to-end jobs and query plans composed from the operators."""
