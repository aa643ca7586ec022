"""Column expressions: tokenizers, JSON typing, time parsing, and the HTML tree."""
