"""End-to-end jobs: each reads its tables, runs its plan and returns a DataFrame."""
