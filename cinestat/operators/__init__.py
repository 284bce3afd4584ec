"""Lazy DataFrame operators: cleaning, marts, rankings, statistics, text, insights."""
