"""Query plan patterns that stay balanced under data skew."""
