"""Exact business reports on sales, products, deliveries and customers."""
