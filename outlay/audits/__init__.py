"""Audits of extracts, blocklists, payments and the warehouse. Findings are returned, not raised."""
