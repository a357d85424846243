"""KPIs computed from fact tables, dashboard panels from marts, and an independent scorecard from the source."""
