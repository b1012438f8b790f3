"""Transform raw API responses, pages and nested studies into the six normalized tables."""
