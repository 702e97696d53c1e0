"""Plans for ingesting, copying, naming, exporting and querying documents."""
