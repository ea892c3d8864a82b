"""Jobs that combine sources, operators and sinks to keep the stored layers up to date."""
