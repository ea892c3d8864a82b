"""App usage models. Training iterates over weighted feature combinations rather than individual rides."""
