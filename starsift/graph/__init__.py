"""Graph algorithms over products and authors, implemented as iterative DataFrame jobs."""
