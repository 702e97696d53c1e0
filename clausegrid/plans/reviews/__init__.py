"""Plans for configuring, running, querying and exporting reviews."""
