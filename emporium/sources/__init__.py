"""Reading raw exports, loading them into tables, and publishing models as views or tables."""
