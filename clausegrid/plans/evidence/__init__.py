"""Plans for verifying cited quotes against their source documents."""
