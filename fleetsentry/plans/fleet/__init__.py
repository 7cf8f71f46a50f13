"""Agent registry, agent availability and fleet-wide dashboards."""
