"""The retailer's business rules as DataFrame transformations: calendar, pricing, delivery and order lifecycle."""
