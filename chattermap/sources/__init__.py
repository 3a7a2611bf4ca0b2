"""Input readers and storage for tables, reports and stages."""
