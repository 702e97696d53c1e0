"""Chat operators for stored messages, in-scope documents and new assistant turns."""
