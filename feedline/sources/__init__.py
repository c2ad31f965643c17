"""Where deliveries come from: a landing manifest plus the lines of each file."""

from feedline.sources.landing import Landing, read_landing_tables, read_table

__all__ = ["Landing", "read_landing_tables", "read_table"]
