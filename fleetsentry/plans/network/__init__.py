"""Analysis of network connections and listening services across the fleet."""
