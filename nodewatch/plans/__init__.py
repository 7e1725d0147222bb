"""Query plans: each job reads the tables of a data folder and returns a DataFrame."""
