"""Column functions: encodings, lenient parsing, snippets, templates."""
