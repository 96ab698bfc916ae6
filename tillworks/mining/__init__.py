"""Data mining jobs that find relationships among products, customers and payment cards."""
