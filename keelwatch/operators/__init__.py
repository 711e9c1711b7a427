"""Domain-independent DataFrame operators that tolerate key skew."""
