"""Models fitted to historical warehouse data. Each is trained on an earlier period than it scores."""
