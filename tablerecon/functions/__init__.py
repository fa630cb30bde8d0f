"""Column functions: comparison methods, text helpers and similarity scores."""
