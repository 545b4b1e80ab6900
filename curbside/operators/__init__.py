"""Generic DataFrame operators with no order or weather domain logic."""
