"""Column expressions: cleaning rules, typing, text lines and fields, great-circle distance."""
