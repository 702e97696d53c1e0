"""Word file I/O: parse file bytes into rows and serialize results computed in Spark back to bytes."""
