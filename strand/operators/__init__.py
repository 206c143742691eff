"""Batch operators over wide-column cells, the table catalog, feeds and consumer groups."""
