"""Query plans: each job reads raw tables under a root folder and returns a DataFrame."""
