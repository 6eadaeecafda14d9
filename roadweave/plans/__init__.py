"""End-to-end plans: building links, matching stops, the whole conflation."""
