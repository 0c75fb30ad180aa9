"""End-to-end batch jobs that validate output paths, write results and report rejected input."""
