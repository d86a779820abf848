"""Reports on invoices, products and customers."""
