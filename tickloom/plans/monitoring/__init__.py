"""The metric store, its dashboards, and producer reports."""
