"""Composed jobs: each reads the stored tables under a root folder and
returns the result of one report or operation as a DataFrame."""
