"""Warehouse reports for finance and sales: exchange rates, import costs and resale prices."""
