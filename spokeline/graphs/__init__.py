"""Iterative graph algorithms on the station network, implemented as DataFrame joins and aggregations."""
