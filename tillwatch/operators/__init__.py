"""Domain-independent distributed operators that keep tasks balanced under data skew."""
