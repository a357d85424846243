"""Analytics that span fact tables and are not covered by the data marts."""
