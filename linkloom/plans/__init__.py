"""End-to-end jobs: each reads its inputs, applies the operators and writes or returns the result."""
