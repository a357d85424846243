"""The star schema: six dimensions, six facts, six marts, and utilities to keep them up to date."""
