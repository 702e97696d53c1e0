"""Plans for storing chats, querying them and building their model context."""
