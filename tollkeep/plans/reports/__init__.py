"""The three published reports, and the daily jobs that build them from the live tables."""
