"""Relational building blocks: zone join, geometry, risk scoring, dashboards, history."""
