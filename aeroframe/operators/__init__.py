"""Table operators: top-k with ties, group numbering and sizes, record blocks, graph iteration."""
