"""Profile, clean and analyze the feed of product listings from sellers."""
