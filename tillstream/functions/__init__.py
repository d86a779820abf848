"""Column functions: cleaning, number and date parsing, and the wire format."""
