"""Traffic and latency statistics."""
