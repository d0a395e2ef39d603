"""Analyses of payments, products, buyers, sellers, logistics and satisfaction."""
