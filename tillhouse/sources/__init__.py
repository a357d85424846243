"""Source extract readers, CSV import and export, and table storage."""
