"""Source-to-warehouse reconciliation controls. They report differences but never fail or modify a build."""
