"""Audits, statements and analyses over the feeds and the profit report."""
