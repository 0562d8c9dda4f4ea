"""Craftsman, product, customer and marketplace-wide reports that complement the customer mart."""
