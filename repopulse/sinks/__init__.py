"""Writers for result tables, text logs and reports."""
