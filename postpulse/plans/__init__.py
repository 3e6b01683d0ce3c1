"""Named jobs: each reads the forum tables from a folder and returns a DataFrame."""
