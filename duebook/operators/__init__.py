"""Domain-independent relational operators that tolerate data skew."""
