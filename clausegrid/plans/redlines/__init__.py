"""Plans for proposing, listing and resolving tracked changes."""
